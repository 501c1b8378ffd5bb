"""Retention of data versions superseded by restating or republishing.

A superseded version is retained for a grace period because readers may still be using it. Each
table's journal records these versions, so any process can tell which have expired. However, a
process deletes only the versions it wrote itself, since anyone with access could edit a journal.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from posixpath import basename, dirname
from time import time

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from closecast.runtime import resolve_hadoop_path
from closecast.sinks.folder import (
    DATA_DIR,
    PROCESS_DATA_VERSIONS,
    SupersededVersion,
    JournaledFolder,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expiry:
    """Expired versions: ``freed`` if deleted, or ``left`` if this process did not commit them."""

    freed: Sequence[SupersededVersion]
    left: Sequence[SupersededVersion]


def total_size(versions: Iterable[SupersededVersion]) -> int:
    return sum(version.size for version in versions)


def find_superseded_versions(
    spark: SparkSession, root: str, grace_period: timedelta
) -> Iterator[SupersededVersion]:
    """Yield the versions remaining under ``root`` that were superseded at least ``grace_period`` ago.

    Files orphaned by a failed write count as superseded by the next successful write.
    """
    folder = JournaledFolder(spark, root)
    cutoff = time() - grace_period.total_seconds()
    if not folder.latest().number:
        for name in folder.children(folders_only=True):
            yield from find_superseded_versions(
                spark, f"{folder.path}/{name}", grace_period
            )
        return
    for version in folder.replaced():
        if version.replaced_at <= cutoff and folder.size(
            version.path.removeprefix(f"{folder.path}/")
        ):
            yield version
    yield from (
        version for version in folder.abandoned() if version.replaced_at <= cutoff
    )


def expire(spark: SparkSession, root: str, grace_period: timedelta) -> Expiry:
    """Report all expired versions under ``root`` and delete those written by this process.

    Applies to every table type and never changes query results. Unrelated files in a version's
    folder are preserved. Skipped versions are no longer reported once they have been deleted.
    """
    deleted, skipped = [], []
    for version in find_superseded_versions(spark, root, grace_period):
        (
            skipped if PROCESS_DATA_VERSIONS.get(version.path) is None else deleted
        ).append(version)
    _remove_versions(spark, [version.path for version in deleted])
    log.log(
        logging.WARNING if skipped else logging.INFO,
        "Expiry under %s: %d copies with %d bytes freed, %d of other processes with %d bytes left",
        *(root, len(deleted), total_size(deleted), len(skipped), total_size(skipped)),
    )
    return Expiry(deleted, skipped)


def expire_process_versions(
    spark: SparkSession, root: str, grace_period: timedelta
) -> None:
    """Delete what ``expire`` would, without reading any journal. Cheap enough to run per batch."""
    cutoff = time() - grace_period.total_seconds()
    prefix = f"{root.rstrip('/')}/"
    expired_paths = [
        path
        for path, replaced_at in PROCESS_DATA_VERSIONS.copy().items()
        if path.startswith(prefix) and replaced_at is not None and replaced_at <= cutoff
    ]
    bytes_freed = _remove_versions(spark, expired_paths)
    log.info(
        "Expired %d replaced copies under %s: %d bytes freed",
        len(expired_paths),
        root,
        bytes_freed,
    )


def _remove_versions(spark: SparkSession, paths: Iterable[str]) -> int:
    """Delete the versions' data files and any emptied write folders, and return the bytes freed.

    A single write may contain hundreds of versions, so its folder is listed once, at the end.
    """
    bytes_freed, parents = 0, set()
    for path in paths:
        fs, folder = resolve_hadoop_path(spark, path)
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            if status.isFile() and (file := status.getPath()).getName().startswith(
                "part-"
            ):
                bytes_freed += status.getLen()
                fs.delete(file, False)
        if _remove_if_empty(fs, folder):
            parents.add(dirname(path))
        del PROCESS_DATA_VERSIONS[path]
    for parent in parents:
        while basename(parent) != DATA_DIR and _remove_if_empty(
            *resolve_hadoop_path(spark, parent)
        ):
            parent = dirname(parent)
    return bytes_freed


def _remove_if_empty(fs: JavaObject, folder: JavaObject) -> bool:
    """Delete a folder that is empty apart from ``_SUCCESS``, and return whether it was deleted."""
    if not fs.exists(folder):
        return False
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return all(name == "_SUCCESS" for name in names) and fs.delete(folder, True)
