"""Streaming job that computes the monthly run rate of drugstore spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closecast.functions.dates import days_of_month, format_period
from closecast.functions.numbers import as_double, null_to_zero, safe_divide
from closecast.operators.aggregates import drop_null_keys
from closecast.operators.calendar import with_day_flags
from closecast.operators.joins import with_group_values
from closecast.plans.supply import is_drugstore, orders
from closecast.sinks.table import Table
from closecast.streaming.stream import StreamConfig


def run_rates(stream: StreamConfig) -> Table:
    """Return the output table of ``start_run_rates``."""
    return stream.table("run_rates")


def start_run_rates(stream: StreamConfig) -> StreamingQuery:
    """Stream spend per business day and projected month-end spend, by month and origin.

    An order from one origin can advance the elapsed days for all origins, so each micro-batch
    overwrites the whole table. The table has only a few rows per month.
    """
    special_days_df = stream.sheets.special_days()
    orders_df = orders(stream.following("supply_auths")).filter(is_drugstore())
    totals_df = (
        with_day_flags(
            drop_null_keys(orders_df, ["event_date", "origin"]), special_days_df
        )
        .groupBy(F.trunc("event_date", "month").alias("month"), "origin")
        .agg(
            F.sum("amount").alias("amount"),
            F.expr("max(if(business, event_date, NULL)) AS last_business_day"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run_rates(stream).replace(_compute_run_rates(batch_df, special_days_df))

    return stream.for_each_batch(totals_df, "complete", write_batch)


def _compute_run_rates(totals_df: DataFrame, special_days_df: DataFrame) -> DataFrame:
    days_df = (
        totals_df.groupBy("month")
        .agg(F.max("last_business_day").alias("reached"))
        .withColumn("event_date", F.explode(days_of_month("month")))
    )
    day_counts_df = (
        with_day_flags(days_df, special_days_df)
        .groupBy("month")
        .agg(
            F.expr("int(count_if(business)) AS business_days"),
            F.expr("int(count_if(business AND event_date <= reached)) AS elapsed"),
        )
    )
    run_rate = null_to_zero(safe_divide("amount", "elapsed"))
    return with_group_values(totals_df, day_counts_df, ["month"]).select(
        format_period("month").alias("event_month"),
        "origin",
        as_double("amount").alias("amount"),
        "business_days",
        "elapsed",
        run_rate.alias("run_rate"),
        (run_rate * F.col("business_days")).alias("month_end_amount"),
    )
