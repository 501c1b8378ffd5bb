"""Backup and restore for the data in a store that cannot be recomputed.

A backup has the same layout as a store. Its manifest records the state of every table and is
committed last, so an interrupted backup leaves the previous one restorable.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from closecast.operators.aggregates import aggregate_digest_parts
from closecast.runtime import run_concurrently
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.serving import merge
from closecast.sinks.snapshots import Snapshots
from closecast.sinks.table import Table

log = logging.getLogger(__name__)

CONTENTS, ZONES = "contents", "zones"


class IncompleteBackupError(RuntimeError):
    """A backup was never finished, or has lost files since."""


def back_up(
    spark: SparkSession, store_path: str, tables: Sequence[str], backup_path: str
) -> None:
    """Back up the zones table and the changed days of ``tables``, given as relative paths."""

    def back_up_table(name: str) -> dict | None:
        if not Table(spark, f"{store_path}/{name}").exists():
            return None
        source = _as_snapshots(Table(spark, f"{store_path}/{name}"))
        target = Snapshots(spark, f"{backup_path}/{name}", source.day_column)
        source.copy_to(target)
        return {
            "entry": target.folder.latest().number,
            "rows": sum(target.days().values()),
        }

    states = run_concurrently(spark, (partial(back_up_table, name) for name in tables))
    manifest = {
        name: state for name, state in zip(tables, states) if state and state["entry"]
    }
    if (zones := Table(spark, f"{store_path}/{ZONES}")).exists():
        target = Table(spark, f"{backup_path}/{ZONES}")
        manifest[ZONES] = {
            "rows": target.replace(zones.read()),
            "entry": target.folder.latest().number,
        }
    manifest_folder = JournaledFolder(spark, f"{backup_path}/{CONTENTS}")
    previous = manifest_folder.latest()
    manifest_folder.commit(
        previous, {"tables": previous.state.get("tables", {}) | manifest}
    )
    log.info("Backed up %d tables of %s to %s", len(manifest), store_path, backup_path)


def restore(spark: SparkSession, backup_path: str, store_path: str) -> list[date]:
    """Restore the days and zones missing from the store, and return the restored dates.

    The backup is fully scanned before anything is written. Existing data is never overwritten,
    so it is safe to rerun a restore after an interruption or after newer pipeline runs.
    """
    manifest = (
        JournaledFolder(spark, f"{backup_path}/{CONTENTS}").latest().state.get("tables")
    )
    if manifest is None:
        raise IncompleteBackupError(f"No backup has been completed at {backup_path}.")
    checks = (
        partial(
            _validate_backup_table, spark, f"{backup_path}/{name}", **manifest[name]
        )
        for name in manifest
    )
    tables = dict(zip(manifest, run_concurrently(spark, checks)))

    def restore_table(name: str) -> list[str]:
        source = _as_snapshots(tables[name])
        target = Snapshots(spark, f"{store_path}/{name}", source.day_column)
        return source.copy_to(target, overwrite=False)

    if ZONES in tables:
        merge(
            Table(spark, f"{store_path}/{ZONES}"),
            tables.pop(ZONES).read(),
            "add",
            ["subzone"],
        )
    days = sorted(
        set().union(
            *run_concurrently(spark, (partial(restore_table, n) for n in tables))
        )
    )
    log.info(
        "Restored %d days from %s: %s",
        len(days),
        backup_path,
        ", ".join(days) or "none",
    )
    return [date.fromisoformat(day) for day in days]


def _as_snapshots(table: Table) -> Snapshots:
    """Wrap a snapshot or history table as ``Snapshots``. Its first column is always the date."""
    snapshots = Snapshots(table.spark, table.folder.path, table.read([]).columns[0])
    snapshots.folder = table.folder
    return snapshots


def _validate_backup_table(
    spark: SparkSession, path: str, entry: int, rows: int
) -> Table:
    """Return the table pinned to ``entry`` after scanning all columns and checking its row count."""
    table = Table(spark, path)
    table.folder = JournaledFolder(spark, path, pinned=entry)
    try:
        backup_df = table.read()
        row_count, _ = backup_df.agg(
            F.count("*"), aggregate_digest_parts(backup_df)
        ).first()
    except (Py4JJavaError, PySparkException, ValueError) as error:
        raise IncompleteBackupError(f"The backup of {path} cannot be read.") from error
    if row_count != rows:
        raise IncompleteBackupError(
            f"The backup of {path} has {row_count} of its {rows} rows."
        )
    return table
