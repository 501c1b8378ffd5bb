"""Corpus table readers, and row keys that identify rows across operators regardless of schema."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite key that identifies a document.
ROW_KEY = ["doc_id", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        F.struct("*").alias("row"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, replacing invalid UTF-8 with U+FFFD."""
    return keyed_rows(docs).select(
        *ROW_KEY, F.make_valid_utf8("row.text").alias("text")
    )
