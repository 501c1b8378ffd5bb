"""Attribute the month's projected overrun to a few service and geography slices."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, RUN_DATE, SERIES_KEYS, SERIES_AREA_KEYS
from closecast.functions.numbers import safe_divide
from closecast.operators.filters import has_projection, in_current_period
from closecast.operators.reshape import compute_subtotals
from closecast.plans.outpatient import outpatient_valuation
from closecast.runtime import materialize

# Every combination of service and geography hierarchy levels, excluding the grand total.
CAUSE_LEVELS = {
    "category": ["category"],
    "zone": ["zone"],
    "series": SERIES_KEYS,
    "area": AREA_KEYS,
    "category_zone": ["category", "zone"],
    "series_zone": [*SERIES_KEYS, "zone"],
    "category_area": ["category", *AREA_KEYS],
    "series_area": SERIES_AREA_KEYS,
}

# A variance of this fraction of the target is considered normal.
BASELINE_DEVIATION = 0.05


def variance_root_causes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, count: int = 5
) -> DataFrame:
    """Return the slices that best explain this month's projected outpatient cost overrun.

    The result is empty at the start of the month, while the projection is still suppressed.
    """
    valuation = outpatient_valuation(spark, data_dir, as_of)
    current = valuation.filter(in_current_period(as_of) & has_projection(as_of))
    return explain_overrun(
        current.select(*SERIES_AREA_KEYS, "target_value", "projected_value"), count
    )


def explain_overrun(valuation: DataFrame, count: int) -> DataFrame:
    """Greedily select up to ``count`` slices, each scoring highest on the still unexplained keys.

    A slice's score is its net variance from target, discounted when its keys offset each other or
    the variance is small for its size. This favours a broad slice for a widespread overrun and a
    narrow one for a concentrated overrun. Each key is attributed to the first matching cause, so
    causes are additive. ``overrun_share`` is a cause's net variance divided by the sum of all
    per-key overruns. Each iteration runs one aggregation and collects one row.
    """
    valuation = materialize(
        valuation.withColumn("valued_gap", F.expr("projected_value - target_value"))
    )
    unexplained, causes = valuation, []
    for rank in range(1, count + 1):
        top_slice = _find_top_slice(unexplained)
        if top_slice is None:
            break
        keys = CAUSE_LEVELS[top_slice.level]
        in_slice = reduce(and_, (F.col(key) == top_slice[key] for key in keys))
        causes.append(F.when(in_slice, _build_cause_struct(rank, top_slice.asDict())))
        unexplained = unexplained.filter(~in_slice)

    total_overrun = valuation.filter("valued_gap > 0").agg(F.sum("valued_gap")).scalar()
    sums = (
        F.sum(name).alias(name)
        for name in ("target_value", "projected_value", "valued_gap")
    )
    return (
        valuation.groupBy(
            F.coalesce(*causes, _build_cause_struct(0, {})).alias("cause")
        )
        .agg(F.count("*").alias("keys"), *sums)
        .select("cause.*", "keys", "target_value", "projected_value", "valued_gap")
        .filter("position > 0")
        .withColumn("overrun_share", safe_divide("valued_gap", total_overrun))
        .orderBy("position")
    )


def _find_top_slice(valuation: DataFrame) -> Row | None:
    """Return the top-scoring slice. Ties usually cover the same keys; prefer the most specific."""
    net_variance = F.sum("valued_gap")
    normalizer = F.sum(F.abs("valued_gap") + BASELINE_DEVIATION * F.abs("target_value"))
    score = F.round(
        net_variance * safe_divide(F.abs(net_variance), normalizer), 6
    ).alias("strength")
    slices = compute_subtotals(valuation, [], CAUSE_LEVELS, score).filter(
        "strength > 0"
    )
    return slices.orderBy(
        F.desc("strength"), *map(F.asc_nulls_last, SERIES_AREA_KEYS)
    ).first()


def _build_cause_struct(rank: int, slice_values: dict) -> Column:
    labels = (
        F.lit(slice_values.get(key)).cast("string").alias(key)
        for key in ["level", *SERIES_AREA_KEYS]
    )
    return F.struct(F.lit(rank).alias("position"), *labels)
