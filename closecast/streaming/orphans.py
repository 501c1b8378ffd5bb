"""Streaming alerts for areas that have no targets, for example after a rezoning."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closecast.domain import AREA_KEYS
from closecast.functions.numbers import total
from closecast.operators.aggregates import fingerprint, drop_null_keys
from closecast.operators.columns import cast_to_double, parse_numbers, union_by_name
from closecast.operators.joins import lookup
from closecast.runtime import materialize
from closecast.sinks.table import Table, partition_by_area
from closecast.streaming.stream import StreamConfig

ALERT_KEYS = ["line", *AREA_KEYS]

# For each monitored service line, its fact table and the target sheet that should list its areas.
FACT_TABLES = {"outpatient": "outpatient_auths", "pharmacy": "pharmacy_auths"}
TARGET_SHEETS = {"outpatient": "outpatient", "pharmacy": "pharmacy_qty"}


def orphan_alerts(stream: StreamConfig) -> Table:
    """Return the table maintained by ``start_orphan_alerts``."""
    return stream.table("alerts", partition_by_area())


def start_orphan_alerts(stream: StreamConfig) -> StreamingQuery:
    """Maintain one alert per service line and unplanned area, with its volume and load times.

    Each micro-batch is aggregated by area and merged into a totals table exactly once. Only the
    affected partitions are rewritten and re-evaluated. If the sheets have changed since the last
    start, all areas are re-evaluated, so correcting a sheet clears its alerts.
    """
    warehouse = stream.following(*FACT_TABLES.values())
    fact_stream = union_by_name(
        parse_numbers(warehouse.table(table), "qty").select(
            F.lit(line).alias("line"),
            *AREA_KEYS,
            F.col("loaded_at").alias("first_loaded_at"),
            F.col("loaded_at").alias("last_loaded_at"),
            F.lit(1).alias("row_count"),
            "qty",
        )
        for line, table in FACT_TABLES.items()
    )
    sheet_areas = union_by_name(
        warehouse.raw_sheet(sheet).select(F.lit(line).alias("line"), *AREA_KEYS)
        for line, sheet in TARGET_SHEETS.items()
    )
    planned_areas = materialize(sheet_areas.distinct())
    alert_metadata = {"sheets": fingerprint(planned_areas)}
    totals = stream.table("totals", partition_by_area())
    alerts = orphan_alerts(stream)

    def refresh_alerts(partitions: Collection[str]) -> None:
        unplanned_areas = cast_to_double(
            lookup(totals.read(partitions), planned_areas, ALERT_KEYS, "left_anti"),
            "qty",
        )
        alerts.replace_slices(
            partitions, alerts.clustered(unplanned_areas), alert_metadata
        )

    def merge_batch(batch_totals: DataFrame, batch_id: int) -> None:
        affected_partitions = totals.slices_of(batch_totals)
        if totals.notes().get("batch") != batch_id:
            merged = (
                _aggregate_alerts(
                    union_by_name([totals.read(affected_partitions), batch_totals])
                )
                if totals.exists()
                else batch_totals
            )
            totals.replace_slices(
                affected_partitions, totals.clustered(merged), {"batch": batch_id}
            )
        refresh_alerts(affected_partitions)

    if totals.exists() and alerts.notes() != alert_metadata:
        refresh_alerts(totals.slices())
    return stream.for_each_batch(
        drop_null_keys(fact_stream, AREA_KEYS), "append", merge_batch, _aggregate_alerts
    )


def _aggregate_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ALERT_KEYS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("row_count").alias("row_count"),
        total("qty").cast("decimal(38, 6)").alias("qty"),
    )
