"""Forecast each group's month-end volume as of the morning of the 16th."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.domain import SERIES_KEYS
from closecast.functions.dates import format_period
from closecast.functions.numbers import as_double, null_to_zero, safe_divide, total
from closecast.functions.periods import (
    financial_year_start,
    period_start_date,
    last_day,
    period_of,
    period_range,
)
from closecast.operators.aggregates import drop_null_keys
from closecast.operators.calendar import DAY_KINDS, build_date_spine, with_day_flags
from closecast.operators.columns import fill_zero
from closecast.operators.filters import filter_date_range
from closecast.operators.joins import lookup
from closecast.plans.outpatient import load_mapped_facts
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

CUTOFF_DAY = 16

MEASURES = ["known_qty", "final_qty", "quiet_qty", "squares"]

# Number of authorisations at which the month-to-date pace gets the same weight as the baseline.
# Low for a whole series or location, which may start, stop or be rezoned; high for a single group.
SERIES_CREDIBILITY = 20
PLACE_CREDIBILITY = 50
GROUP_CREDIBILITY = 400

# Lower bound on the relative error, regardless of group size.
SYSTEMATIC_ERROR = 0.03


@dataclass(frozen=True)
class MonthSplit:
    """Completed months from ``first`` on. Those before this financial year are the training set."""

    first: str
    as_of: date

    @property
    def periods(self) -> list[str]:
        return period_range(self.first, period_of(self.as_of, -1))

    @property
    def first_scored(self) -> str:
        return financial_year_start(self.as_of)

    @property
    def is_training(self) -> Column:
        return F.col("period") < self.first_scored


def _cutoff_date() -> Column:
    return F.date_add(F.trunc("event_date", "month"), CUTOFF_DAY - 1)


def monthly_volumes(
    warehouse: Warehouse, keys: Sequence[str], split: MonthSplit
) -> DataFrame:
    """Aggregate volume per key and event month: known at cutoff, final and on non-business days."""
    facts = filter_date_range(
        load_mapped_facts(warehouse),
        period_start_date(split.first),
        split.as_of.replace(day=1),
    )
    known_at_cutoff = (
        F.greatest("event_date", F.col("loaded_at").cast("date")) < _cutoff_date()
    )
    return (
        with_day_flags(drop_null_keys(facts, keys), warehouse.special_days())
        .groupBy(*keys, F.trunc("event_date", "month").alias("month"))
        .agg(
            total("qty", where=known_at_cutoff).alias("known_qty"),
            total("qty").alias("final_qty"),
            total("qty", where=~F.col("business")).alias("quiet_qty"),
            total(as_double("qty") * as_double("qty")).alias("squares"),
        )
        .select(*keys, format_period("month").alias("period"), *MEASURES)
    )


def month_exposures(warehouse: Warehouse, split: MonthSplit) -> DataFrame:
    """Compute business and non-business day exposure per period, at the cutoff and at ``as_of``.

    Each day is weighted by the average activity of its day type and by the share of its rows
    expected to have arrived. Both are estimated from data loaded before the first scored month.
    """
    special_days = warehouse.special_days()
    start = period_start_date(split.first)
    training_end = period_start_date(split.first_scored)
    facts = filter_date_range(
        warehouse.known_before(training_end).table("outpatient_auths"),
        start,
        training_end,
    )
    delay = F.expr("greatest(datediff(date(loaded_at), event_date), 0) AS delay")
    arrivals = materialize(
        facts.groupBy("event_date", delay).agg(F.count("*").alias("rows"))
    )

    day_type = F.struct(
        F.expr("if(special, -1, weekday) AS weekday"), *DAY_KINDS
    ).alias("day_type")
    activity = (
        with_day_flags(arrivals, special_days)
        .groupBy(day_type)
        .agg(F.expr("sum(rows) / size(collect_set(event_date)) AS activity"))
    )
    # Correct for right truncation: a delay is only observable for dates at least that old.
    rate = F.sum("rows") / ((training_end - start).days - F.col("delay"))
    rates_by_delay = arrivals.groupBy("delay").agg(rate.alias("rate"))
    delay_curve = rates_by_delay.selectExpr(
        "sort_array(collect_list(struct(delay, rate)))"
    ).scalar()

    def sum_exposure(observed_on: Column, day_filter: str) -> Column:
        elapsed_days = F.datediff(observed_on, "event_date")
        arrived = F.filter("curve", lambda point: point.delay < elapsed_days)
        arrival_weight = F.aggregate(
            arrived, F.lit(0.0), lambda acc, point: acc + point.rate
        )
        return total(F.col("activity") * arrival_weight, where=F.expr(day_filter))

    as_of = F.lit(split.as_of)
    spine = build_date_spine(
        warehouse.spark, start, last_day(period_of(split.as_of, -1))
    )
    return (
        with_day_flags(spine, special_days)
        .select("event_date", "business", day_type, delay_curve.alias("curve"))
        .join(activity, "day_type", "left")
        .groupBy(format_period("event_date").alias("period"))
        .agg(
            sum_exposure(as_of, "business").alias("busy"),
            sum_exposure(as_of, "NOT business").alias("quiet"),
            sum_exposure(_cutoff_date(), "business").alias("early_busy"),
            sum_exposure(_cutoff_date(), "NOT business").alias("early_quiet"),
        )
    )


def with_outlook(
    volumes: DataFrame,
    exposures: DataFrame,
    location_keys: Sequence[str],
    split: MonthSplit,
) -> DataFrame:
    """Add month-end ``expected_qty`` and its standard error, ``spread``, to stored volumes.

    A group is one series in one location. Its remaining volume is forecast from the series'
    average group, scaled by the group's size and by the month-to-date pace of the series, the
    location and the group itself.
    """
    df = lookup(fill_zero(volumes, *MEASURES), exposures, ["period"])
    baselines = materialize(_fit_series_baselines(df.filter(split.is_training)))
    df = lookup(df, baselines, SERIES_KEYS).fillna(
        {"busy_rate": 0.0, "quiet_rate": 0.0, "reported": 0.0, "lump": 1.0}
    )
    df = _scale_to_group_size(df, [*SERIES_KEYS, *location_keys], split.is_training)
    df = materialize(df.select(*volumes.columns, "lump", "usual_known", "usual_rest"))

    df = _adjust_for_pace(df, [*SERIES_KEYS, "period"], SERIES_CREDIBILITY)
    df = _adjust_for_pace(df, [*location_keys, "period"], PLACE_CREDIBILITY)
    group_pace = _smoothed_ratio(
        F.col("known_qty"), F.col("usual_known"), F.col("lump") * GROUP_CREDIBILITY
    )
    return df.withColumn("rest", group_pace * F.col("usual_rest")).selectExpr(
        *volumes.columns,
        "known_qty + rest AS expected_qty",
        f"sqrt(lump * (rest + lump) + pow({SYSTEMATIC_ERROR} * rest, 2)) AS spread",
    )


def _fit_series_baselines(training_df: DataFrame) -> DataFrame:
    """Estimate baseline parameters for each series' average group from the training months.

    These are the volume per unit of business and non-business exposure, the share of pre-cutoff
    volume ``reported`` by the cutoff, and the dispersion index ``lump`` (variance over mean).
    """
    business_rate = null_to_zero(
        safe_divide(F.expr("sum(final_qty - quiet_qty)"), F.sum("busy"))
    )
    non_business_rate = null_to_zero(safe_divide(F.sum("quiet_qty"), F.sum("quiet")))
    expected_at_cutoff = business_rate * F.sum(
        "early_busy"
    ) + non_business_rate * F.sum("early_quiet")
    baselines = {
        "busy_rate": F.greatest(business_rate, F.lit(0)),
        "quiet_rate": F.greatest(non_business_rate, F.lit(0)),
        "reported": F.greatest(
            safe_divide(F.sum("known_qty"), expected_at_cutoff), F.lit(0)
        ),
        "lump": F.greatest(safe_divide(F.sum("squares"), F.sum("final_qty")), F.lit(1)),
    }
    return training_df.groupBy(*SERIES_KEYS).agg(
        *(expr.alias(name) for name, expr in baselines.items())
    )


def _scale_to_group_size(
    df: DataFrame, group_keys: Sequence[str], is_training: Column
) -> DataFrame:
    """Add each group's monthly baseline volumes, ``usual_known`` and ``usual_rest``.

    Group size is a leave-one-out estimate that excludes the month being scored, so errors on
    training months are comparable to out-of-sample errors.
    """

    def sum_other_training_months(value: Column) -> Column:
        training_value = F.when(is_training, value).otherwise(0)
        return (
            F.sum(training_value).over(Window.partitionBy(*group_keys)) - training_value
        )

    baseline = F.expr("busy_rate * busy + quiet_rate * quiet")
    baseline_known = F.expr(
        "reported * (busy_rate * early_busy + quiet_rate * early_quiet)"
    )
    size_factor = _smoothed_ratio(
        sum_other_training_months(F.col("final_qty")),
        sum_other_training_months(baseline),
        F.col("lump"),
    )
    baseline_remaining = F.greatest(baseline - baseline_known, F.lit(0))
    return df.withColumn("size", size_factor).withColumns(
        {
            "usual_known": F.col("size") * baseline_known,
            "usual_rest": F.col("size") * baseline_remaining,
        }
    )


def _adjust_for_pace(df: DataFrame, keys: Sequence[str], credibility: int) -> DataFrame:
    """Scale the baseline volumes by the month-to-date pace of all rows with the same keys."""
    pace = _smoothed_ratio(
        F.expr("sum(known_qty / lump)"), F.expr("sum(usual_known / lump)"), credibility
    )
    pace_by_key = materialize(df.groupBy(*keys).agg(pace.alias("pace")))
    scaled = {
        name: F.col(name) * F.col("pace") for name in ("usual_known", "usual_rest")
    }
    return lookup(df, pace_by_key, keys).withColumns(scaled).drop("pace")


def _smoothed_ratio(observed: Column, expected: Column, prior: Column | int) -> Column:
    """Return ``observed / expected``, shrunk toward 1 by adding ``prior`` to both terms."""
    return (F.greatest(observed, F.lit(0)) + prior) / (expected + prior)
