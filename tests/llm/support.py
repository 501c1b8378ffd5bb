"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Tab\tand\x0bvertical\x0cfeed\r\nno break em\x1cfile\x85next",
    "ÀÉÎ straße ΣΟΦΟΣ İstanbul é ́alone 日本語のテキスト 🙂🙂",
    "nul\x00byte and 'quotes' it's we'll 12345 3.14 <|endoftext|> x<|startoftext|>y",
    "\n\nblank lines\n\n\n  and   runs of   spaces   \n",
    "w" * 3000,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row size count position text_key set_key spans cut shard score lot others place label "
    "bucket cell part digest key strata before rate offset id vector"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, vocabulary: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents(spark, enumerate(texts))


def create_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents with a fixed language and source from ``(doc_id, text)`` pairs."""
    records = (
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    )
    return create_df(spark, DOCUMENT_SCHEMA, records).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c"], F.lit("extra"))
    )


def sample(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
