"""Backtest of the pharmacy spend projection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import FIRST_PLAN_PERIOD, RUN_DATE
from closecast.functions.dates import format_period
from closecast.functions.numbers import safe_divide, total
from closecast.functions.periods import (
    period_start_date,
    last_day,
    period_of,
    period_range,
)
from closecast.operators.aggregates import sum_by
from closecast.operators.calendar import build_date_spine, with_day_flags
from closecast.operators.columns import cast_to_double, fill_zero, parse_dates
from closecast.operators.filters import LOOKBACK_DAYS
from closecast.operators.forecast import scale_for_special_days, weekday_baselines
from closecast.operators.valuation import compute_unit_costs
from closecast.plans.pharmacy import load_projected_prescriptions
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse


def pharmacy_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    first_period: str = FIRST_PLAN_PERIOD,
) -> DataFrame:
    """Replay the spend projection for each day of past months and compare it with final spend.

    Each run uses only rows dated and loaded before its run date. The facts are aggregated
    once, to a table whose size is bounded by the date range, and all runs are derived from it.
    """
    warehouse = Warehouse(spark, data_dir)
    last_period = period_of(as_of, -1)
    arrivals_df = _aggregate_arrivals(warehouse)
    in_range_df = arrivals_df.filter(
        F.col("period").isin(period_range(first_period, last_period))
    )
    month_start = F.try_to_date("period", "yyyyMM")
    costs_df = compute_unit_costs(
        _expand_to_run_dates(in_range_df, month_start, F.last_day(month_start)),
        ["run_date"],
    )
    final_spend_df = sum_by(in_range_df, ["period"], "amount").toDF(
        "period", "final_amount"
    )

    runs_df = (
        build_date_spine(spark, period_start_date(first_period), last_day(last_period))
        .select(
            F.col("event_date").alias("run_date"),
            format_period("event_date").alias("period"),
        )
        .join(
            costs_df.withColumnRenamed("mean_daily_cost", "unit_cost"),
            "run_date",
            "left",
        )
        .join(
            _forecast_remaining_volume(arrivals_df, warehouse.special_days()),
            "run_date",
            "left",
        )
        .join(final_spend_df, "period", "left")
    )
    runs_df = fill_zero(runs_df, "amount", "unit_cost", "remaining", "final_amount")
    projected = F.expr("unit_cost * remaining + amount")
    return cast_to_double(runs_df, "amount", "final_amount").select(
        "run_date",
        "period",
        "amount",
        "unit_cost",
        "remaining",
        projected.alias("projected_amount"),
        "final_amount",
        safe_divide(projected - F.col("final_amount"), "final_amount").alias(
            "error_ratio"
        ),
    )


def _aggregate_arrivals(warehouse: Warehouse) -> DataFrame:
    """Sum volume and spend by period, day and the date first available to a run (``first_run``)."""
    first_run = F.date_add(F.greatest("event_date", F.col("loaded_at").cast("date")), 1)
    return materialize(
        parse_dates(load_projected_prescriptions(warehouse))
        .groupBy("period", "event_date", first_run.alias("first_run"))
        .agg(total("qty").alias("qty"), total("amount").alias("amount"))
    )


def _expand_to_run_dates(
    arrivals_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each dated row to every ``run_date`` in the range on which it was available."""
    available_from = F.greatest("first_run", start_date)
    available_df = arrivals_df.filter(
        F.col("event_date").isNotNull() & (available_from <= end_date)
    )
    return available_df.withColumn(
        "run_date", F.explode(F.sequence(available_from, end_date))
    )


def _forecast_remaining_volume(
    arrivals_df: DataFrame, special_days_df: DataFrame
) -> DataFrame:
    """Forecast the month's remaining volume for each run that already has data for its month."""
    event_date = F.col("event_date")
    lookback_df = _expand_to_run_dates(
        arrivals_df, event_date, F.date_add(event_date, LOOKBACK_DAYS)
    )
    runs_df = (
        with_day_flags(
            sum_by(lookback_df, ["run_date", "event_date"], "qty"), special_days_df
        )
        .groupBy("run_date")
        .agg(
            weekday_baselines("if(special, NULL, qty)").alias("baselines"),
            F.max(event_date).alias("last_seen"),
        )
        .filter("last_seen >= trunc(run_date, 'month')")
    )
    horizon_df = runs_df.selectExpr(
        "*", "explode(sequence(run_date, last_day(run_date))) AS event_date"
    )
    remaining_qty = F.greatest(
        F.sum(scale_for_special_days(F.expr("baselines[weekday]"))), F.lit(0)
    )
    return (
        with_day_flags(horizon_df, special_days_df)
        .groupBy("run_date")
        .agg(remaining_qty.alias("remaining"))
    )
