"""Quarantine an export's corrupt records so that a few of them need not fail the load."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closecast.functions.numbers import total
from closecast.runtime import materialized_briefly
from closecast.sources.csv_files import (
    MISFIT,
    SOURCE_FILE,
    TOLERANT,
    parse_record,
    read_csv,
    with_corrupt_record_column,
    with_source_file,
)
from closecast.sources.files import blanks_to_null


class TooManyRejectsError(ValueError):
    """Raised when an export has too many rejected records for the rest to be trusted."""


@dataclass(frozen=True)
class ParsedExport:
    """An export split into ``rows`` that match its schema and ``rejects`` that do not.

    Each reject has its source ``file``, the raw ``record`` and a ``reason``: ``mistyped`` if a
    value does not match its column's type, or ``malformed`` if the record is not a JSON object or
    has the wrong number of fields. An unbalanced quote can merge many lines into one record, so
    ``rejected_lines`` counts lines rather than records.
    """

    rows: DataFrame
    rejects: DataFrame
    row_count: int
    rejected_lines: int

    @property
    def rejected_share(self) -> float:
        return self.rejected_lines / max(self.row_count + self.rejected_lines, 1)


@contextmanager
def sifted(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> Iterator[ParsedExport]:
    """Parse CSV or JSON Lines once into rows and rejects, with ``read_report``'s parallelism.

    The result is valid only inside the ``with`` block. A mismatched header still fails the read.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with materialized_briefly(
        spark, _read_permissive(spark, path, file_format, schema)
    ) as records:
        is_valid = F.col(MISFIT).isNull()
        rejects = records.filter(~is_valid).select(
            F.col(SOURCE_FILE).alias("file"),
            F.col(MISFIT).alias("record"),
            _get_reject_reason(file_format, schema).alias("reason"),
        )
        counts = records.agg(
            F.count_if(is_valid), total(F.regexp_count(MISFIT, F.lit("\n")) + 1)
        )
        valid_rows = blanks_to_null(records.filter(is_valid).drop(MISFIT, SOURCE_FILE))
        yield ParsedExport(valid_rows, rejects, *counts.first())


def _read_permissive(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    if file_format == "csv":
        return read_csv(spark, path, schema, tolerant=True)
    if file_format == "json":
        reader = spark.read.schema(with_corrupt_record_column(schema)).options(
            **TOLERANT
        )
        return with_source_file(reader.json(path))
    raise ValueError(
        f"Only CSV and JSON have records that can be set aside, not {file_format}."
    )


def _get_reject_reason(file_format: str, schema: StructType) -> Column:
    """Return ``mistyped`` if a reject parses with an all-string schema, otherwise ``malformed``."""
    string_schema = with_corrupt_record_column(
        StructType([StructField(name, StringType()) for name in schema.names])
    )
    parse = parse_record if file_format == "csv" else F.from_json
    # If the field were selected directly, Spark would prune the others and miss the parse error.
    corrupt_records = F.transform(
        F.array(parse(F.col(MISFIT), string_schema, TOLERANT)), lambda row: row[MISFIT]
    )
    return F.when(corrupt_records[0].isNull(), "mistyped").otherwise("malformed")
