"""Registry of the incremental fact stages, with audit, drift detection, repair and compaction."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.jobs import monthly, outpatient, pharmacy, supply
from closecast.jobs.line import RunContext
from closecast.operators.columns import union_by_name
from closecast.runtime import run_concurrently
from closecast.sinks.stage import NotStagedError
from closecast.sinks.store import Store

FACTS = {
    facts.name: facts
    for facts in (
        outpatient.AUTHS,
        outpatient.OTHER_SERVICES,
        pharmacy.AUTHS,
        supply.ORDERS,
        supply.CREDITS,
        monthly.DISABILITY_ORDERS,
        monthly.PROSTHESIS_ORDERS,
    )
}


def staged(store: Store) -> list[str]:
    """Return the names of the fact stages that exist in the store."""
    return [name for name, facts in FACTS.items() if facts.stage(store).exists()]


def audit(store: Store, names: Iterable[str] | None = None) -> DataFrame:
    """Read the given stages (default: all) and check each partition against its recorded metadata.

    Returns the columns ``stage``, ``slice``, ``recorded_rows``, ``readable_rows`` and ``damaged``.
    ``slice`` is the partition's day or month, or null for undated rows.
    """
    return _check_partitions(
        store, names, lambda name: FACTS[name].stage(store).audit()
    )


def drift(run: RunContext, names: Iterable[str] | None = None) -> DataFrame:
    """Compare each partition of the given stages (default: all) with the current warehouse data.

    A daily sync only looks back six months, so older partitions gradually become stale. This shows
    when a full sync is due and what it would write. Returns the columns ``stage``, ``slice``,
    ``staged_rows``, ``warehouse_rows`` and ``stale``. ``slice`` is null for undated rows.
    """

    def detect_drift(name: str) -> DataFrame:
        return FACTS[name].stage(run.store).drift(_extract_facts(run, name))

    return _check_partitions(run.store, names, detect_drift)


def drifted_rows(run: RunContext, name: str) -> DataFrame:
    """Return the rows missing from a stage (``change`` > 0) or deleted from the warehouse."""
    return FACTS[name].stage(run.store).drifted_rows(_extract_facts(run, name))


def gather(
    store: Store, names: Iterable[str] | None = None, min_folders: int = 2
) -> dict[str, list[str]]:
    """Compact the small files left by late-arriving rows in the given stages (default: all).

    Returns the compacted partitions per stage.
    """
    names = list(dict.fromkeys(names or staged(store)))
    steps = (partial(FACTS[name].stage(store).gather, min_folders) for name in names)
    return dict(zip(names, run_concurrently(store.spark, steps)))


def repair(run: RunContext, names: Iterable[str] | None = None) -> dict[str, list[str]]:
    """Reload the damaged partitions of the given stages (default: all) from the warehouse.

    Returns the repaired partitions per stage. As in any load, rows are mapped to their current
    zones. The next run recomputes any stored aggregates covering a repaired day. Safe to rerun.
    """

    def repair_stage(name: str) -> list[str]:
        return FACTS[name].stage(run.store).repair(_extract_facts(run, name))

    names = list(dict.fromkeys(names or staged(run.store)))
    return dict(
        zip(
            names,
            run_concurrently(
                run.spark, (partial(repair_stage, name) for name in names)
            ),
        )
    )


def _extract_facts(run: RunContext, name: str) -> DataFrame:
    return run.in_current_zones(FACTS[name].extract(run.warehouse))


def _check_partitions(
    store: Store, names: Iterable[str] | None, check_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Run a partition-level check on the given stages (default: all) and union the results."""

    def check_stage(name: str) -> DataFrame:
        results = check_fn(name)
        partition_col, *result_cols = results.columns
        partition_label = F.col(partition_col).cast("string").alias("slice")
        return results.select(F.lit(name).alias("stage"), partition_label, *result_cols)

    names = list(dict.fromkeys(names or staged(store)))
    if not names:
        raise NotStagedError(f"Nothing is staged in {store.root}.")
    return union_by_name(
        run_concurrently(store.spark, (partial(check_stage, name) for name in names))
    )
