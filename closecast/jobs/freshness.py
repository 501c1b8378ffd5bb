"""Freshness check that reports when upstream loads last finished, run before the daily jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import parse_timestamp, strip
from closecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The warehouse processes and datasets that the reports depend on.
MONITORED_PROCESSES = ("6", "14", "17", "37")
MONITORED_DATASETS = ("ds1", "ds2")


def warehouse_freshness(
    spark: SparkSession,
    data_dir: str,
    processes: Sequence[str] = MONITORED_PROCESSES,
    datasets: Sequence[str] = MONITORED_DATASETS,
) -> DataFrame:
    """Log and return the last update time of each monitored load, as ``dd/MM/yyyy HH:mm``.

    Values that are not valid timestamps, such as an in-progress note, pass through unchanged.
    Processes and datasets are logged in separate messages.
    """
    kind = F.col("process_kind")
    process_id = F.col("process_id")
    is_monitored = ((kind == "process") & process_id.isin(list(processes))) | (
        (kind == "dataset") & process_id.isin(list(datasets))
    )
    # Reformat as a string to preserve the wall-clock time regardless of the session time zone.
    formatted = F.regexp_replace(
        strip("last_updated"), r"(\d+)-(\d+)-(\d+) (\d+:\d+):\d+", "$3/$2/$1 $4"
    )
    display_value = F.when(
        parse_timestamp("last_updated").isNotNull(), formatted
    ).otherwise(F.col("last_updated"))
    freshness_df = (
        Warehouse(spark, data_dir)
        .table("process_control")
        .filter(is_monitored)
        .select("process_kind", "process_name", display_value.alias("last_updated"))
    )
    _log_freshness(freshness_df)
    return freshness_df


def _log_freshness(freshness_df: DataFrame) -> None:
    entry = F.concat_ws(
        ": ", "process_name", F.coalesce("last_updated", F.lit("unknown"))
    )
    # Safe to collect: the control table has only a few rows per load, regardless of fact volume.
    rows = sorted(freshness_df.select("process_kind", entry.alias("entry")).collect())
    for kind, title in {
        "process": "Warehouse processes",
        "dataset": "Datasets",
    }.items():
        entries = [row.entry for row in rows if row.process_kind == kind]
        log.info("%s last updated: %s", title, "; ".join(entries) or "none found")
