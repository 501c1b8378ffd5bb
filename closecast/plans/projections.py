"""Alternative outpatient month-end projections, forecast backtesting and projection drift."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    FIRST_PLAN_PERIOD,
    RUN_DATE,
    SERIES_KEYS,
    SERIES_AREA_KEYS,
)
from closecast.functions.numbers import null_to_zero, safe_divide, total
from closecast.functions.periods import period_start_date, last_day, period_of
from closecast.functions.windows import running
from closecast.operators.aggregates import drop_null_keys, sum_by
from closecast.operators.allocation import allocate_largest_remainder
from closecast.operators.calendar import build_date_spine, with_day_flags
from closecast.operators.filters import (
    PROJECTION_CUTOFF_DAY,
    LOOKBACK_DAYS,
    filter_date_range,
    in_current_period,
    in_past_period,
    lookback_start,
)
from closecast.operators.forecast import (
    expand_to_month_days,
    scale_for_special_days,
    weekday_baselines,
)
from closecast.operators.joins import with_actuals, with_group_values
from closecast.plans import outpatient
from closecast.runtime import run_concurrently, materialize, new_scratch_path
from closecast.sinks.snapshots import Snapshots
from closecast.sources.warehouse import Warehouse, is_loaded_before


def allocation_without_loss(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Allocate each subcategory's month-end projection to planned areas without rounding loss."""
    warehouse = Warehouse(spark, data_dir)
    facts = outpatient.load_mapped_facts(warehouse)
    current_targets = outpatient.aggregate_targets(warehouse).filter(
        in_current_period(as_of)
    )
    past_facts = facts.filter(in_past_period(as_of))
    history = with_actuals(
        current_targets, past_facts, SERIES_AREA_KEYS, "qty", unique=True
    )
    projections = outpatient.get_month_end_projections(
        outpatient.project_daily_volume(warehouse, facts, as_of)
    )
    area_weights = with_group_values(history, projections, ["subcategory"]).selectExpr(
        *SERIES_AREA_KEYS,
        "greatest(qty, 0) AS weight",
        "coalesce(month_end, 0) AS month_end",
    )
    allocated = allocate_largest_remainder(
        area_weights,
        ["subcategory"],
        amount="month_end",
        weight="weight",
        ties=["category", *AREA_KEYS],
    )
    return allocated.drop("month_end")


def subzone_daily_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build a bottom-up daily forecast of the current month for each series and area.

    These groups are sparse, so a day without rows counts as 0 and nothing is rounded.
    """
    warehouse = Warehouse(spark, data_dir)
    start_date = lookback_start(as_of)
    special_days = warehouse.special_days()
    regular_days_by_weekday = (
        with_day_flags(
            build_date_spine(spark, start_date, as_of - timedelta(days=1)), special_days
        )
        .filter("NOT special")
        .groupBy("weekday")
        .agg(F.collect_list("event_date").alias("model_days"))
    )
    facts = filter_date_range(
        outpatient.load_mapped_facts(warehouse), start_date, before=as_of
    )
    history = (
        sum_by(facts, [*SERIES_AREA_KEYS, "event_date"], "qty")
        .groupBy(*SERIES_AREA_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(event_date, qty))) AS qty_by_day"
            )
        )
    )
    weekday_qty = F.expr(
        "aggregate(model_days, 0L, (qty, day) -> qty + coalesce(qty_by_day[day], 0))"
    )
    baseline = null_to_zero(safe_divide(weekday_qty, F.size("model_days")))
    projected_qty = F.when(F.col("event_date") < as_of, F.col("actual")).otherwise(
        F.col("forecast")
    )
    return (
        with_day_flags(expand_to_month_days(history, F.lit(as_of)), special_days)
        # The weekday table has at most seven rows, so it is always safe to broadcast.
        .join(F.broadcast(regular_days_by_weekday), "weekday", "left")
        .select(
            "event_date",
            *SERIES_AREA_KEYS,
            "actual",
            scale_for_special_days(baseline, whole_units=False).alias("forecast"),
        )
        .withColumn(
            "cum_projected",
            F.sum(projected_qty).over(running(SERIES_AREA_KEYS, "event_date")),
        )
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    first_period: str = FIRST_PLAN_PERIOD,
) -> DataFrame:
    """Backtest the weekday forecast for each day of past months against final monthly actuals.

    Each replayed run uses only rows dated and loaded before its run date. All runs derive from
    a single aggregation of the facts, whose size is bounded by the number of series and dates.
    """
    warehouse = Warehouse(spark, data_dir)
    special_days = warehouse.special_days()
    run_keys = ["run_date", *SERIES_KEYS]
    arrivals = _aggregate_arrivals(outpatient.load_mapped_facts(warehouse))
    in_backtest_range = F.col("run_date").between(
        period_start_date(first_period), last_day(period_of(as_of, -1))
    )
    lookback_volumes = with_day_flags(
        _expand_to_run_dates(arrivals).filter(in_backtest_range), special_days
    )

    runs = lookback_volumes.groupBy(*run_keys).agg(
        total("qty", where=F.expr("event_date >= trunc(run_date, 'month')")).alias(
            "so_far"
        ),
        weekday_baselines("if(special, NULL, qty)").alias("baselines"),
    )
    remaining_days = runs.selectExpr(
        "*", "explode(sequence(run_date, last_day(run_date))) event_date"
    )
    remaining_qty = F.sum(scale_for_special_days(F.expr("baselines[weekday]")))
    projections = (
        with_day_flags(remaining_days, special_days)
        .groupBy(*run_keys)
        .agg((F.max("so_far") + remaining_qty).alias("projected"))
        .withColumn("month", F.trunc("run_date", "month"))
    )

    monthly_actuals = arrivals.groupBy(
        *SERIES_KEYS, F.trunc("event_date", "month").alias("month")
    ).agg(F.sum("qty").alias("final_qty"))
    return projections.join(monthly_actuals, [*SERIES_KEYS, "month"], "left").select(
        *run_keys,
        "projected",
        null_to_zero("final_qty").alias("final_qty"),
        safe_divide(F.expr("projected - final_qty"), "final_qty").alias("error_ratio"),
    )


def _aggregate_arrivals(facts: DataFrame) -> DataFrame:
    """Sum ``qty`` by series, event date and ``age`` (days until the rows were visible to a run).

    Rows that arrived too late for any lookback window share a single age bucket.
    """
    days_late = F.greatest(
        F.datediff(F.col("loaded_at").cast("date"), "event_date"), F.lit(0)
    )
    age = F.least(days_late, F.lit(LOOKBACK_DAYS)) + 1
    return materialize(
        drop_null_keys(filter_date_range(facts), SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "event_date", age.alias("age"))
        .agg(total("qty").alias("qty"))
    )


def _expand_to_run_dates(arrivals: DataFrame) -> DataFrame:
    """Return each day's ``qty`` as of every ``run_date`` whose lookback window includes it."""
    daily_keys = [*SERIES_KEYS, "event_date"]
    age_window = Window.partitionBy(*daily_keys).orderBy("age")
    next_age = F.lead("age", default=LOOKBACK_DAYS + 1).over(age_window)
    return (
        arrivals.filter(F.col("age") <= LOOKBACK_DAYS)
        .withColumns({"qty": F.sum("qty").over(age_window), "next_age": next_age})
        .selectExpr(
            *daily_keys, "qty", "explode(sequence(age, next_age - 1)) AS days_later"
        )
        .selectExpr(*daily_keys, "qty", "date_add(event_date, days_later) AS run_date")
    )


def projection_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Compute the change in each area's month-end projection between run snapshots.

    Each run is replayed from the rows loaded before its run date, and all runs share one scan.
    The run dates default to the projection cutoff day, the day after it (both capped at
    ``as_of``) and ``as_of`` itself.
    """
    cutoff_dates = (
        min(as_of, as_of.replace(day=day))
        for day in (PROJECTION_CUTOFF_DAY, PROJECTION_CUTOFF_DAY + 1)
    )
    run_dates = run_dates or sorted({*cutoff_dates, as_of})
    warehouse = Warehouse(spark, data_dir)
    first_seen = F.coalesce(
        *(F.when(is_loaded_before(day), day) for day in sorted(run_dates))
    )
    volumes = outpatient.aggregate_facts(
        warehouse, min(run_dates), first_seen=first_seen
    )
    projections = run_concurrently(
        spark,
        (partial(_replay_projection, warehouse, volumes, day) for day in run_dates),
    )
    snapshots = Snapshots(spark, new_scratch_path(spark, "drift"))
    for day, projection in zip(run_dates, projections):
        snapshots.save(projection, day)
    return with_snapshot_changes(
        snapshots.read(), SERIES_AREA_KEYS, ["actual", "projected"]
    )


def _replay_projection(
    warehouse: Warehouse, volumes: DataFrame, day: date
) -> DataFrame:
    allocation = outpatient.build_allocation(
        warehouse, volumes.filter(F.col("first_seen") <= day), day
    )
    current_allocation = allocation.filter(in_current_period(day))
    return materialize(
        current_allocation.select(*SERIES_AREA_KEYS, "actual", "projected")
    )


def with_snapshot_changes(
    snapshots: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_change``: the difference from the key's preceding snapshot, if any."""
    snapshot_window = Window.partitionBy(*keys).orderBy("load_date")
    return snapshots.withColumns(
        {
            f"{name}_change": F.col(name) - F.lag(name).over(snapshot_window)
            for name in measures
        }
    )
