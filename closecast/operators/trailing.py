"""Trailing averages over the latest observed periods. Gaps are skipped, not counted as zero."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.numbers import safe_divide, round_to_integer
from closecast.functions.periods import period_of
from closecast.functions.windows import whole
from closecast.operators.filters import in_current_period

TRAILING_SPANS = (6, 12)


def filter_latest_periods(
    df: DataFrame, keys: Sequence[str], num_periods: int
) -> DataFrame:
    """Keep the latest ``num_periods`` periods per key, ranked by ``recency`` (1 is the latest)."""
    recency = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc("period")))
    return df.withColumn("recency", recency).filter(F.col("recency") <= num_periods)


def with_trailing_averages(
    monthly: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    as_of: date,
    spans: Sequence[int] = TRAILING_SPANS,
) -> DataFrame:
    """Add a rounded ``avg_<measure>_<span>`` to each key's row for the previous period.

    ``monthly`` must have one row per key and period. The incomplete current period is excluded.
    """
    is_current = in_current_period(as_of)
    recency_window = Window.partitionBy(*keys).orderBy("is_current", F.desc("period"))
    ranked = monthly.withColumn("is_current", is_current).withColumn(
        "recency", F.when(~is_current, F.row_number().over(recency_window))
    )
    is_previous = F.col("period") == period_of(as_of, -1)
    full_window = whole(recency_window)
    averages = {}
    for measure in measures:
        for span in spans:
            value = F.when(F.col("recency") <= span, F.col(measure))
            average = safe_divide(
                F.sum(value).over(full_window), F.count(value).over(full_window)
            )
            averages[f"avg_{measure}_{span}"] = F.when(
                is_previous, round_to_integer(average)
            )
    return ranked.withColumns(averages).drop("is_current", "recency")
