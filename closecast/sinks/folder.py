"""A folder on any Hadoop file system, with a commit journal that tracks its current files."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from posixpath import basename, dirname
from time import time

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from closecast.runtime import get_file_names, resolve_hadoop_path

JOURNAL_DIR = "_journal"
DATA_DIR = "data"

# Each write's folder has a Hive-style partition name, so Spark can read several as one table.
WRITE_ID_COLUMN = "table_write"

# Maps each data folder written by this process to when it was superseded, or None until then.
PROCESS_DATA_VERSIONS: dict[str, float | None] = {}


class NotWrittenError(FileNotFoundError):
    """Raised when nothing has been written to the folder yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. A folder supports one writer at a time."""


@dataclass(frozen=True)
class JournalEntry:
    """A numbered version of a folder's state. Entry 0 is the state before the first write."""

    number: int
    state: dict

    @property
    def paths(self) -> set[str]:
        """The data folders referenced by this entry."""
        return {
            path for paths in self.state.get("slices", {}).values() for path in paths
        }


@dataclass(frozen=True)
class SupersededVersion:
    """A superseded data folder, with its size in bytes and the Unix time it was replaced."""

    path: str
    size: int
    replaced_at: float


class JournaledFolder:
    """A folder with one subfolder per write under ``data/`` and a journal under ``_journal/``.

    Each journal entry also records the data folders it superseded. Set ``pinned`` to read the
    folder as of that entry number.
    """

    def __init__(self, spark: SparkSession, path: str, pinned: int | None = None):
        self.path = path.rstrip("/")
        self._spark = spark
        self._pinned = pinned
        self._files, self._root = resolve_hadoop_path(spark, self.path)

    def children(
        self, relative_path: str = "", folders_only: bool = False
    ) -> list[str]:
        """Return the sorted names in a subfolder, excluding hidden and marker files."""
        folder = self._locate(relative_path)
        if not self._files.exists(folder):
            return []
        statuses = self._files.listStatus(folder)
        names = get_file_names(self._spark, statuses)
        if folders_only:
            names = [name for i, name in enumerate(names) if statuses[i].isDirectory()]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def existing(self, paths: Iterable[str]) -> list[str]:
        """Return the relative paths that exist, listing each parent folder only once."""
        list_children = cache(lambda parent: set(self.children(parent)))
        return [
            path for path in paths if basename(path) in list_children(dirname(path))
        ]

    def new_data_folder(self, previous: JournalEntry) -> str:
        """Return a unique relative path that includes the number of the entry that will commit it."""
        return f"{DATA_DIR}/{WRITE_ID_COLUMN}={previous.number + 1}-{uuid.uuid4().hex}"

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the data files in a subfolder."""
        statuses = self._files.globStatus(self._locate(f"{relative_path}/part-*"))
        return sum(status.getLen() for status in statuses or [])

    def latest(self) -> JournalEntry:
        """Return the latest entry, or the pinned entry if one is set.

        Entry numbers are contiguous, so an exponential search avoids listing the journal.
        """
        if self._pinned is not None:
            return self.entry(self._pinned)

        def has_no_next_entry(number: int) -> bool:
            return not self._files.exists(self._entry_file(number + 1))

        upper_bound = 0
        while not has_no_next_entry(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return self.entry(bisect_left(range(upper_bound), True, key=has_no_next_entry))

    def commit(self, previous: JournalEntry, state: dict) -> JournalEntry:
        """Atomically commit ``state`` as the entry after ``previous``."""
        if superseded_paths := sorted(previous.paths - JournalEntry(0, state).paths):
            sizes = {path: self.size(path) for path in superseded_paths}
            state = state | {"replaced": sizes, "replaced_at": time()}
        if "slices" in previous.state:
            state = state | {"account_from": self._first_open(previous)}
        temp_file = self._locate(f"{JOURNAL_DIR}/.{uuid.uuid4().hex}")
        entry_file = self._entry_file(previous.number + 1)
        stream = self._files.create(temp_file, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        if self._files.exists(entry_file) or not self._files.rename(
            temp_file, entry_file
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer.")
        current = JournalEntry(previous.number + 1, state)
        for path in current.paths - previous.paths:
            PROCESS_DATA_VERSIONS[f"{self.path}/{path}"] = None
        for path in superseded_paths:
            if f"{self.path}/{path}" in PROCESS_DATA_VERSIONS:
                PROCESS_DATA_VERSIONS[f"{self.path}/{path}"] = state["replaced_at"]
        return current

    def replaced(self) -> list[SupersededVersion]:
        """Return the superseded versions whose folders still exist, whichever process wrote them.

        The journal scan starts at the oldest such version, so its cost does not grow with table age.
        """
        latest, versions = self.latest(), {}
        for number in range(latest.state.get("account_from", 1), latest.number + 1):
            state = self.entry(number).state
            for path, size in state.get("replaced", {}).items():
                versions[path] = SupersededVersion(
                    f"{self.path}/{path}", size, state["replaced_at"]
                )
        return [versions[path] for path in self.existing(versions)]

    def abandoned(self) -> list[SupersededVersion]:
        """Return the orphaned folders of writes that failed or were killed before committing.

        A write is orphaned only once another write has committed its target entry number. It can
        never commit after that, so a slow in-progress write is not mistaken for an orphan.
        """
        latest_number, versions = self.latest().number, []
        for name in self.children(DATA_DIR):
            match = re.fullmatch(rf"{WRITE_ID_COLUMN}=(\d+)-[0-9a-f]{{32}}", name)
            if not match or not 0 < (number := int(match[1])) <= latest_number:
                continue
            path = f"{DATA_DIR}/{name}"
            if not any(
                committed.startswith(path) for committed in self.entry(number).paths
            ):
                size = self._files.getContentSummary(self._locate(path)).getLength()
                entry_status = self._files.getFileStatus(self._entry_file(number))
                replaced_at = entry_status.getModificationTime() / 1000
                versions.append(
                    SupersededVersion(f"{self.path}/{path}", size, replaced_at)
                )
        return [version for version in versions if version.size]

    def entry(self, number: int) -> JournalEntry:
        if number == 0:
            return JournalEntry(0, {})
        stream = self._files.open(self._entry_file(number))
        try:
            return JournalEntry(number, json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _first_open(self, latest: JournalEntry) -> int:
        """Return the number of the first entry whose superseded versions may still exist."""
        for number in range(latest.state.get("account_from", 1), latest.number + 1):
            if any(map(self.size, self.entry(number).state.get("replaced", ()))):
                return number
        return latest.number + 1

    def _entry_file(self, number: int) -> JavaObject:
        return self._locate(f"{JOURNAL_DIR}/{number:012d}.json")

    def _locate(self, relative_path: str) -> JavaObject:
        return self._root.suffix(f"/{relative_path}")
