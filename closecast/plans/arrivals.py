"""Reports on late-arriving outpatient data, restatement impact and feed anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, HISTORY_START, RUN_DATE
from closecast.functions.dates import format_period, month_index
from closecast.functions.numbers import mean, safe_divide, round_to_integer, total
from closecast.functions.periods import (
    add_months,
    period_of,
    period_range,
    restatement_cutoff,
)
from closecast.functions.rules import first_match
from closecast.functions.windows import running, whole
from closecast.operators.aggregates import drop_null_keys, sum_by
from closecast.operators.filters import LOOKBACK_DAYS, filter_date_range, lookback_start
from closecast.operators.joins import lookup
from closecast.sources.warehouse import Warehouse, is_loaded_before

# Below this weekday baseline, a halving or doubling is ordinary noise.
MIN_ANOMALY_BASELINE = 10


def _build_lag_triangle(facts: DataFrame) -> DataFrame:
    """Aggregate row count and volume by zone, event ``month`` and load lag in calendar months."""
    lag = F.greatest(month_index("loaded_at") - month_index("event_date"), F.lit(0))
    return facts.groupBy(
        "zone", F.trunc("event_date", "month").alias("month"), lag.alias("lag_months")
    ).agg(F.count("*").alias("row_count"), total("qty").alias("qty"))


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative monthly volume by lag, to check the restatement window is long enough."""
    lag_window = running(["zone", "month"], "lag_months")
    cum_qty = F.sum("qty").over(lag_window)
    return _build_lag_triangle(
        filter_date_range(Warehouse(spark, data_dir).table("outpatient_auths"))
    ).select(
        "zone",
        format_period("month").alias("event_month"),
        "lag_months",
        "row_count",
        "qty",
        cum_qty.alias("cum_qty"),
        safe_divide(cum_qty, F.sum("qty").over(whole(lag_window))).alias("cum_share"),
    )


def estimate_unreported_volume(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date = HISTORY_START,
) -> DataFrame:
    """Estimate each past month's final volume by the chain-ladder method, as of the last month end.

    Each step from one lag to the next has a development factor: the growth across the zone's
    months that have completed that step. A month is scaled by the factors of its remaining steps.
    """
    month_start = as_of.replace(day=1)
    snapshot = (
        Warehouse(spark, data_dir).known_before(month_start).table("outpatient_auths")
    )
    triangle = _build_lag_triangle(
        drop_null_keys(filter_date_range(snapshot, since, before=month_start), ["zone"])
    )
    steps = F.sequence(
        F.lit(0), F.lit(len(period_range(period_of(since), period_of(as_of, -2))))
    )
    age_months = month_index(F.lit(add_months(month_start, -1))) - month_index("month")
    step_totals = (
        triangle.withColumn("step", F.explode(steps))
        .groupBy("zone", "month", "step")
        .agg(
            total("qty", where=F.expr("lag_months <= step")).alias("before_step"),
            total("qty", where=F.expr("lag_months <= step + 1")).alias("after_step"),
            F.sum("qty").alias("reported_qty"),
        )
    )
    is_observed = age_months > F.col("step")
    step_window = Window.partitionBy("zone", "step")
    qty_after, qty_before = (
        F.sum(F.when(is_observed, F.col(name))).over(step_window)
        for name in ("after_step", "before_step")
    )
    return (
        step_totals.withColumn(
            "factor",
            F.coalesce(
                F.when(~is_observed, safe_divide(qty_after, qty_before)), F.lit(1.0)
            ),
        )
        .groupBy("zone", format_period("month").alias("event_month"), "reported_qty")
        .agg(F.product("factor").alias("growth_factor"))
        .withColumn("estimated_qty", F.expr("reported_qty * growth_factor"))
    )


def restatement_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    last_sync: date | None = None,
) -> DataFrame:
    """What restating adds to the stage, and what only a complete sync would recover.

    ``last_sync`` is the day of the last complete sync, by default the first of the month.
    """
    is_stored = is_loaded_before(last_sync or as_of.replace(day=1))
    is_recent = F.col("event_date") >= restatement_cutoff(as_of)
    return (
        filter_date_range(Warehouse(spark, data_dir).table("outpatient_auths"))
        .groupBy(format_period("event_date").alias("event_month"), *AREA_KEYS)
        .agg(
            total("qty", where=is_stored).alias("stored_qty"),
            total("qty", where=is_stored | is_recent).alias("restated_qty"),
            total("qty").alias("complete_qty"),
            F.count_if(~is_stored & is_recent).alias("added_rows"),
            F.count_if(~is_stored & ~is_recent).alias("missed_rows"),
        )
        .filter("added_rows > 0 OR missed_rows > 0")
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date | None = None,
) -> DataFrame:
    """Find non-special days when a zone's volume was over twice or under half its weekday baseline.

    Days are checked from ``since``, which defaults to the first day with a full lookback window.
    """
    warehouse = Warehouse(spark, data_dir)
    since = since or HISTORY_START + timedelta(days=LOOKBACK_DAYS)
    special_days = warehouse.special_days()
    facts = filter_date_range(
        warehouse.table("outpatient_auths"), lookback_start(since), before=as_of
    )
    daily_totals = sum_by(facts, ["zone", "event_date"], "qty")
    # Explode each daily total to the later dates whose baseline includes it. This also creates
    # rows for dates with no facts, which are exactly the kind of dates to flag.
    exploded = lookup(
        daily_totals, special_days, ["event_date"], "left_anti"
    ).withColumn("days_later", F.explode(F.lit(list(range(0, LOOKBACK_DAYS + 1, 7)))))
    target_date = F.date_add("event_date", "days_later").alias("event_date")
    daily_stats = exploded.groupBy("zone", target_date).agg(
        total("qty", where=F.expr("days_later = 0")).alias("actual"),
        round_to_integer(mean(F.expr("if(days_later > 0, qty, NULL)"))).alias(
            "baseline"
        ),
    )
    direction = first_match(
        {
            "high": F.expr("actual > 2 * baseline"),
            "low": F.expr("2 * actual < baseline"),
        }
    )
    return (
        lookup(
            filter_date_range(daily_stats, since, before=as_of),
            special_days,
            ["event_date"],
            "left_anti",
        )
        .filter((F.col("baseline") >= MIN_ANOMALY_BASELINE) & direction.isNotNull())
        .select(
            "zone", "event_date", "actual", "baseline", direction.alias("direction")
        )
    )
