"""Spark session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()

MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SCAN_LOCK = Lock()

_PROCESS_FOLDER_NAME = f"closecast-{uuid.uuid4().hex}"

# Attribute that holds the scratch folder of a DataFrame returned by ``materialize``.
_SCRATCH_FOLDER = "_closecast_scratch_folder"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates several hundred classes, most of which are shared between reports.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The defaults only tune performance; any session will work."""
    builder = SparkSession.builder.appName("closecast")
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_file_names(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the names in a Hadoop listing, fetched from the JVM as one string for speed."""
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    paths_str = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{paths_str[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


@contextmanager
def listing_in_few_tasks(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily cap file listing parallelism at one task per core instead of one per folder."""
    num_cores = spark.sparkContext.defaultParallelism
    if folders <= num_cores:
        yield
        return
    with _LISTING_LOCK, settings(spark, {LISTING_PARALLELISM_KEY: str(num_cores)}):
        yield


@contextmanager
def scanning_in_many_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split large file scans into roughly ``tasks`` partitions or more.

    The setting is session-wide, so a lock serializes callers that request more tasks than cores.
    """
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _SCAN_LOCK:
        tasks = max(tasks, int(spark.conf.get(MIN_SCAN_PARTITIONS_KEY) or 0))
        with settings(spark, {MIN_SCAN_PARTITIONS_KEY: str(tasks)}):
            yield


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir`` that lasts until this process ends.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = Path(tempfile.gettempdir()).resolve().as_uri()
    return f"{_create_process_folder(spark, shared_dir)}/{prefix}-{uuid.uuid4().hex}"


def _create_process_folder(spark: SparkSession, shared_dir: str) -> str:
    """Create a per-process subfolder and register it for deletion on exit."""
    folder = f"{shared_dir.rstrip('/')}/{_PROCESS_FOLDER_NAME}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a shared scratch table so it can be reused without recomputation.

    The table survives executor loss and gives the optimizer an accurate size for join planning.
    ``options`` are passed to the Parquet writer.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    materialized_df = _write_and_reload(rows.sparkSession, rows, folder, **options)
    vars(materialized_df)[_SCRATCH_FOLDER] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := vars(df).pop(_SCRATCH_FOLDER, None):
            _remove_process_folder(df.sparkSession, folder)


def replace_materialized(source_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Materialize ``derived_df``, then discard the ``source_df`` it was computed from."""
    materialized_df = materialize(derived_df)
    discard(source_df)
    return materialized_df


@contextmanager
def materialized_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but reload the data in ``spark`` and delete it when the block exits."""
    folder = new_scratch_path(spark, "batch")
    try:
        yield _write_and_reload(spark, rows, folder)
    finally:
        _remove_process_folder(spark, folder)


def _remove_process_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, folder: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
