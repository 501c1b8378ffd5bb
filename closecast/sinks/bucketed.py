"""Bucketed copies of slowly changing tables, shuffled once per change instead of on every read."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closecast.operators.aggregates import fingerprint
from closecast.operators.columns import quoted
from closecast.runtime import resolve_hadoop_path
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.table import UNPARTITIONED


class BucketedTable:
    """A table bucketed by ``keys``, so joins and aggregations on those keys avoid a shuffle.

    The bucket count equals the session's shuffle partition count, so the table is also
    co-partitioned with any DataFrame that was just shuffled on the same keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = JournaledFolder(spark, path)
        self.keys = list(keys)

    def of(self, df: DataFrame) -> DataFrame:
        """Return the bucketed copy of ``df``, rewriting it if stale. The check takes one scan."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        cache_key = [df.schema.simpleString(), fingerprint(df), self.keys, num_buckets]
        entry = self.folder.latest()
        if entry.state.get("source") != cache_key:
            new_folder = self.folder.new_data_folder(entry)
            writer = df.repartition(num_buckets, *self.keys).write.bucketBy(
                num_buckets, *self.keys
            )
            with self._passing_name() as name:
                writer.saveAsTable(name, "parquet", path=self._location(new_folder))
            entry = self.folder.commit(
                entry, {"source": cache_key, "slices": {UNPARTITIONED: [new_folder]}}
            )

        [current_folder] = entry.paths
        location = (
            self._location(current_folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._passing_name() as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({df.schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({", ".join(map(quoted, self.keys))}) INTO {num_buckets} BUCKETS
                    LOCATION '{location}'"""
            )
            return self.spark.table(name)

    def _location(self, relative_path: str) -> str:
        """Fully qualify a path, since the catalog resolves relative paths against its own folder."""
        fs, hadoop_path = resolve_hadoop_path(
            self.spark, f"{self.folder.path}/{relative_path}"
        )
        return fs.makeQualified(hadoop_path).toString()

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        Spark tracks bucketing only for tables registered in the catalog.
        """
        name = f"closecast_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
