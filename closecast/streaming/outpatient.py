"""Outpatient streaming jobs: incremental staging and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closecast.domain import SERIES_KEYS
from closecast.functions.dates import format_period
from closecast.functions.numbers import total
from closecast.operators.aggregates import drop_null_keys
from closecast.operators.columns import parse_dates
from closecast.plans.outpatient import load_mapped_facts
from closecast.sinks.table import Table, partition_by_month
from closecast.streaming.stream import StreamConfig

DAILY_KEYS = ["event_date", *SERIES_KEYS, "zone"]


def _read_fact_stream(stream: StreamConfig) -> DataFrame:
    facts = parse_dates(load_mapped_facts(stream.following("outpatient_auths"))).drop(
        "defaulted"
    )
    return facts.withColumn("event_month", format_period("event_date"))


def start_staging(stream: StreamConfig) -> StreamingQuery:
    """Append parsed, mapped rows to staging. The file sink commits each batch exactly once."""
    writer = (
        _read_fact_stream(stream)
        .writeStream.format("parquet")
        .partitionBy("event_month")
    )
    return stream.start(writer.option("path", f"{stream.output}/stage"))


def staged(stream: StreamConfig) -> DataFrame:
    """Read all rows committed by ``start_staging``."""
    return stream.spark.read.schema(_read_fact_stream(stream).schema).parquet(
        f"{stream.output}/stage"
    )


def summarise_stage(stream: StreamConfig) -> DataFrame:
    """Return staged row count and volume by month and category, including undated/unmapped rows."""
    by_category = staged(stream).groupBy("event_month", "category")
    return by_category.agg(F.count("*").alias("row_count"), total("qty").alias("qty"))


def daily_actuals(stream: StreamConfig) -> Table:
    """Return the table maintained by ``start_daily_actuals``."""
    return stream.table("daily_actuals", partition_by_month())


def start_daily_actuals(stream: StreamConfig) -> StreamingQuery:
    """Upsert daily totals per series and zone. A late row updates the total for its event date."""
    totals = (
        drop_null_keys(_read_fact_stream(stream), DAILY_KEYS)
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            total("qty").alias("actual"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return stream.upsert_totals(totals, daily_actuals(stream), DAILY_KEYS)
