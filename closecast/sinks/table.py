"""A Parquet table with atomic full and partition-level overwrites."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.domain import AREA_KEYS
from closecast.functions.cells import parse_iso_date
from closecast.functions.numbers import null_to_zero
from closecast.operators.columns import quoted, union_by_name
from closecast.runtime import listing_in_few_tasks
from closecast.sinks.folder import (
    DATA_DIR,
    WRITE_ID_COLUMN,
    JournaledFolder,
    NotWrittenError,
)

PARTITION_COLUMN = "table_slice"
UNPARTITIONED = "all"

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Commit metadata, or a callback that builds it from the number of rows written.
CommitMetadata = Mapping | Callable[[int], Mapping] | None

# Number of folders a partition can accumulate through appends before it is compacted.
MAX_FOLDERS = 32

# Existing tables depend on this bucket count. Changing it requires rebuilding them.
AREA_BUCKETS = 16


def partition_by_month(date_column: str = "event_date") -> Column:
    """Return a monthly partition key as a yyyyMM integer, which sorts fast. Null dates map to 0."""
    return null_to_zero(F.year(date_column) * 100 + F.month(date_column))


def by_period(period: Column | None = None) -> Column:
    """Return a period partition key. Null and malformed periods map to ``other``."""
    period = F.col("period") if period is None else period
    return F.when(period.rlike(r"\A\d{6}\z"), period).otherwise("other")


def by_day() -> Column:
    """Return a daily partition key parsed from ``event_date``, falling back to the period."""
    return F.coalesce(parse_iso_date("event_date").cast("string"), by_period())


def partition_by_area(*parent_keys: Column) -> Column:
    """Return a partition key that hashes areas into buckets, prefixed by any ``parent_keys``."""
    return F.concat_ws(
        "-",
        *parent_keys,
        F.pmod(F.xxhash64(*AREA_KEYS), F.lit(AREA_BUCKETS)).cast("string"),
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation whose ``rows`` metric counts the rows as they are written."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


class Table:
    """A table of partitions ("slices"), such as months, each stored as a list of Parquet folders.

    ``partition_by`` is the partition key and should have low cardinality. An update writes only
    the affected partitions; the journal references the others by path. ``notes`` holds metadata
    that is committed with the data.

    If ``partition_by`` is the name of a date column, it is used as the Spark partition column,
    which enables partition pruning on reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | str | None = None
    ):
        self.spark = spark
        self.folder = JournaledFolder(spark, path)
        self.partition_column = partition_by if isinstance(partition_by, str) else None
        if self.partition_column:
            partition_by = F.coalesce(
                F.col(partition_by).cast("string"), F.lit(NULL_PARTITION)
            )
        self.slice_by = partition_by

    def exists(self) -> bool:
        return bool(self.folder.latest().state)

    def notes(self) -> dict:
        return self.folder.latest().state.get("notes", {})

    def slices(self) -> dict[str, list[str]]:
        """Map each partition to its folders, which change whenever its rows do."""
        return self.folder.latest().state.get("slices", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, using the merged schema."""
        state = self._state()
        paths = [
            path
            for name, paths in state["slices"].items()
            if partitions is None or name in partitions
            for path in paths
        ]
        return self._scan(state, paths)

    def read_all_copies(self) -> DataFrame:
        """Read every data file in storage, including those no longer referenced."""
        unpartitioned_state = self._state() | {"partitioned_by": None}
        return self._scan(
            unpartitioned_state, [DATA_DIR] if self.folder.children(DATA_DIR) else []
        )

    def slices_of(self, df: DataFrame) -> list[str]:
        """List the partitions that the rows of ``df`` belong to."""
        return (
            [UNPARTITIONED]
            if self.slice_by is None
            else sorted(self._count_by_slice(df))
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition key to avoid writing many small files after a shuffle.

        Relies on adaptive query execution to split large partitions, and is a no-op without it.
        """
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            return df
        if self.slice_by is None:
            return df.hint("rebalance")
        return (
            df.withColumn(PARTITION_COLUMN, self.slice_by)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._commit(df, None, notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df``, compacting any fragmented partitions in the same write."""
        fragmented = [
            name for name, paths in self.slices().items() if len(paths) >= MAX_FOLDERS
        ]
        if fragmented:
            df = union_by_name([self.read(fragmented), df])
        self.replace_slices(fragmented, self.clustered(df), notes)

    def replace_slices(
        self, partitions: Collection[str], df: DataFrame, notes: CommitMetadata = None
    ) -> int:
        """Drop the given partitions, append ``df`` and return the number of rows written."""
        return self._commit(df, partitions, notes)

    def drop_slices(self, partitions: Collection[str], notes: Mapping) -> None:
        """Drop the given partitions, if any, in a metadata-only commit."""
        previous = self.folder.latest()
        retained = {
            name: paths
            for name, paths in previous.state["slices"].items()
            if name not in partitions
        }
        layout = {key: previous.state.get(key) for key in ("schema", "partitioned_by")}
        self.folder.commit(
            previous, layout | {"slices": retained, "notes": dict(notes)}
        )

    def _count_by_slice(self, df: DataFrame) -> dict[str, int]:
        partition_key = F.lit(UNPARTITIONED) if self.slice_by is None else self.slice_by
        return {
            str(name): count
            for name, count in df.groupBy(partition_key).count().collect()
        }

    def _state(self) -> dict:
        state = self.folder.latest().state
        if not state:
            raise NotWrittenError(f"Nothing has been written to {self.folder.path}.")
        return state

    def _scan(self, state: dict, paths: Collection[str], **options: str) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        folders = [f"{self.folder.path}/{path}" for path in paths]
        reader = self.spark.read.options(**options)
        if not state.get("partitioned_by"):
            return reader.schema(schema).parquet(*folders, recursiveFileLookup=True)
        reader = reader.schema(StructType([*schema]).add(WRITE_ID_COLUMN, "string"))
        reader = reader.option("basePath", f"{self.folder.path}/{DATA_DIR}")
        with listing_in_few_tasks(self.spark, len(folders)):
            return reader.parquet(*folders).select(*map(quoted, schema.names))

    def _commit(
        self, df: DataFrame, to_replace: Collection[str] | None, notes: CommitMetadata
    ) -> int:
        """Replace the ``to_replace`` partitions with ``df``, or overwrite the table if None."""
        previous = self.folder.latest()
        base_state = {} if to_replace is None else previous.state
        schema = _merge_schemas(base_state.get("schema"), df.schema)
        partition_column = (
            base_state.get("partitioned_by") if base_state else self.partition_column
        )
        partitions = {
            name: paths
            for name, paths in base_state.get("slices", {}).items()
            if name not in to_replace
        }
        df, observation = observe_row_count(df)
        folder = self.folder.new_data_folder(previous)
        for name, path in self._write(df, folder, partition_column).items():
            partitions[name] = [*partitions.get(name, []), path]
        row_count = observation.get["rows"]
        state = {
            "schema": schema.jsonValue(),
            "partitioned_by": partition_column,
            "slices": partitions,
            "notes": dict(notes(row_count) if callable(notes) else notes or {}),
        }
        self.folder.commit(previous, state)
        return row_count

    def _write(
        self, df: DataFrame, folder: str, partition_column: str | None
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return the relative path of each partition."""
        if self.slice_by is None:
            df.write.parquet(f"{self.folder.path}/{folder}")
            return {UNPARTITIONED: folder}
        output_df = (
            df if partition_column else df.withColumn(PARTITION_COLUMN, self.slice_by)
        )
        output_df.write.partitionBy(partition_column or PARTITION_COLUMN).parquet(
            f"{self.folder.path}/{folder}"
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self.folder.children(folder)
        }


def _merge_schemas(stored_schema: dict | None, new_schema: StructType) -> StructType:
    """Append new columns to the stored schema. Raise ``TypeError`` if a column's type changes."""
    fields = (
        {field.name: field for field in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for field in new_schema:
        expected_type = fields.setdefault(field.name, field).dataType.simpleString()
        if expected_type != field.dataType.simpleString():
            raise TypeError(
                f"{field.name} is {expected_type}, not {field.dataType.simpleString()}."
            )
    return StructType(list(fields.values()))
