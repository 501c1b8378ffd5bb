"""Flat CSV exports for spreadsheets and other consumers outside Spark."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closecast.operators.columns import quoted
from closecast.sinks.folder import DATA_DIR, JournaledFolder, NotWrittenError
from closecast.sinks.table import UNPARTITIONED, observe_row_count
from closecast.sources.csv_files import CSV_OPTIONS
from closecast.sources.files import number_in_file_order

# Keep each file small enough to open in a spreadsheet and to read back in a single task.
MAX_ROWS_PER_FILE = 1_000_000


class InvalidExportError(RuntimeError):
    """Raised when the row count read back from an export differs from the count written."""


def format_money(amount: Column | str) -> Column:
    """Format an exact amount to two decimals, with half-even rounding and no scientific notation."""
    return F.bround(amount, 2).cast("decimal(38,2)").cast("string")


class CsvExport:
    """A set of CSV files with ISO dates and nulls written as empty fields."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = JournaledFolder(spark, path)

    def replace(
        self, df: DataFrame, order_by: Sequence[str] = (), header: bool = True
    ) -> int:
        """Write, validate and commit a new export. On failure, the previous export stays current.

        Rows are sorted across files by ``order_by``, ascending with nulls last.
        """
        previous = self.folder.latest()
        folder = self.folder.new_data_folder(previous)
        state = {
            "schema": df.schema.jsonValue(),
            "header": header,
            "slices": {UNPARTITIONED: [folder]},
        }
        if order_by:
            df = df.orderBy(*map(F.asc_nulls_last, order_by))
        df, observation = observe_row_count(df)
        writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        writer.csv(f"{self.folder.path}/{folder}", header=header)

        rows_written = observation.get["rows"]
        rows_read = self._scan(state, df.schema).count()
        if rows_read != rows_written:
            raise InvalidExportError(
                f"{self.folder.path}: wrote {rows_written} rows but read back {rows_read}."
            )
        self.folder.commit(previous, state)
        return rows_written

    def files(self) -> list[str]:
        """Return the file paths of the current export, in row order."""
        [folder] = self._state()["slices"][UNPARTITIONED]
        names = (
            name for name in self.folder.children(folder) if name.startswith("part-")
        )
        return [
            f"{self.folder.path}/{folder}/{name}"
            for name in sorted(names, key=_file_sort_key)
        ]

    def read(self) -> DataFrame:
        """Read the current export with its original schema."""
        state = self._state()
        return self._scan(state, StructType.fromJson(state["schema"]))

    def read_all_copies(self) -> DataFrame:
        """Read every retained version of the export. All must have the current columns."""
        state = self._state() | {"slices": {UNPARTITIONED: [DATA_DIR]}}
        return self._scan(state, StructType.fromJson(state["schema"]))

    def read_cells(self) -> DataFrame:
        """Read the current export as strings, with a 1-based row ``position`` across all files."""
        state = self._state()
        columns = StructType.fromJson(state["schema"]).names
        raw_df = self._scan(
            state, StructType([StructField(name, StringType()) for name in columns])
        )
        numbered_df = number_in_file_order(raw_df, "position")
        return numbered_df.select("position", *map(quoted, columns)).fillna("")

    def _state(self) -> dict:
        state = self.folder.latest().state
        if not state:
            raise NotWrittenError(f"Nothing has been exported to {self.folder.path}.")
        return state

    def _scan(self, state: dict, schema: StructType) -> DataFrame:
        # Empty fields are always read as null. A unique nullValue keeps "" distinct from null.
        options = CSV_OPTIONS | {"lineSep": "\n", "nullValue": uuid.uuid4().hex}
        reader = self.spark.read.schema(schema).options(
            **options, recursiveFileLookup=True
        )
        [folder] = state["slices"][UNPARTITIONED]
        return reader.csv(
            f"{self.folder.path}/{folder}", header=state["header"], mode="FAILFAST"
        )


def _file_sort_key(name: str) -> tuple[int, int]:
    """Parse the task index and per-task file index from a Spark part file name."""
    task_index, file_index = re.fullmatch(r"part-(\d+)-.*c(\d+)\.csv.*", name).groups()
    return int(task_index), int(file_index)
