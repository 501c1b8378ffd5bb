"""Source, sink and trigger configuration for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closecast.runtime import materialized_briefly
from closecast.sinks.retention import expire_process_versions
from closecast.sinks.serving import merge
from closecast.sinks.table import Table
from closecast.sources.schemas import SCHEMAS
from closecast.sources.warehouse import Warehouse

# An autoscaling cluster may have very few cores when a stream starts.
MIN_STATE_PARTITIONS = 8

# Each task keeps a file open for up to this many output partitions, such as months. By default,
# Spark keeps only one open and first sorts the task's entire input in memory.
MAX_CONCURRENT_WRITERS = 64
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for one streaming job.

    Facts arrive as Parquet files under ``<landing>/<table>``, and ``sheets`` provides the static
    tables. The job writes its tables and checkpoint under ``output``, and resumes from that
    checkpoint when restarted with the same folder. Without an ``interval``, it processes the
    available data and stops. The sheets are read on each start.

    Every batch writes one file per state partition, so ``state_partitions`` defaults to about one
    per core; the number is fixed when a query first starts. With ``expire_after``, the job deletes
    the table versions that it wrote and later replaced, once they reach that age.
    """

    sheets: Warehouse
    landing: str
    output: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    expire_after: timedelta | None = None

    @property
    def spark(self) -> SparkSession:
        return self.sheets.spark

    def following(self, *tables: str) -> Warehouse:
        """Return a warehouse that reads ``tables`` as streams, so batch plans apply unchanged."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        session = self._own_session()
        streams = {
            table: session.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(f"{self.landing}/{table}")
            for table in tables
        }
        return self.sheets.replacing(**streams)

    def table(self, name: str, partition_by: Column | None = None) -> Table:
        return Table(self.spark, f"{self.output}/{name}", partition_by)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output}/progress"
        )

    def for_each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame, int], None],
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Transform and materialize each micro-batch, then pass it to ``handler`` with its ID.

        The last batch is replayed after a failure, so ``handler`` must be idempotent. The batch is
        bound to the caller's session, as the stream's session may lack adaptive query execution.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with materialized_briefly(
                self.spark, transform(batch)
            ) as materialized_batch:
                handler(materialized_batch, batch_id)
            if self.expire_after is not None:
                expire_process_versions(self.spark, self.output, self.expire_after)

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def upsert_totals(
        self, totals: DataFrame, table: Table, keys: Sequence[str]
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate by upserting the changed totals."""
        return self.for_each_batch(
            totals, "update", lambda updates, _: merge(table, updates, "upsert", keys)
        )

    def _own_session(self) -> SparkSession:
        """Copy the caller's config to a new session so partition settings stay isolated from other threads."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        default_partitions = max(
            self.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        )
        session.conf.set(
            "spark.sql.shuffle.partitions", self.state_partitions or default_partitions
        )
        if not int(session.conf.get(MAX_CONCURRENT_WRITERS_KEY)):
            session.conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
        return session
