"""Readers for warehouse reports and planning sheets delivered as files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.functions.cells import blank_to_null, number
from closecast.functions.numbers import as_double
from closecast.functions.windows import running
from closecast.operators.columns import is_string_column, quoted, union_by_name
from closecast.operators.joins import with_group_values
from closecast.runtime import run_concurrently, materialize
from closecast.sources.csv_files import CSV_OPTIONS, read_csv
from closecast.sources.sheets import SHEETS

log = logging.getLogger(__name__)


def read_report(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a report exported as CSV with a header, JSON Lines, ORC or Parquet.

    Fails if a record or header does not match the schema. CSV cannot distinguish empty strings
    from null, so they become null in every format. Even a single file is read in parallel.
    """
    if file_format == "csv":
        return blanks_to_null(read_csv(spark, path, schema))
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    return blanks_to_null(reader.load(path))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    string_columns = [name for name in df.columns if is_string_column(df, name)]
    return df.withColumns(
        {name: blank_to_null(quoted(name)) for name in string_columns}
    )


def number_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number across CSV files, taking their paths in natural sort order."""
    helper_columns = {
        "_file": F.col("_metadata.file_path"),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_rows = materialize(df.withColumns(helper_columns))
    file_stats = indexed_rows.groupBy("_file").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    natural_sort_key = F.transform(
        F.regexp_extract_all("_file", F.lit(r"(\d+|\D+)")),
        lambda part: F.when(part.rlike(r"\d"), F.lpad(part, 32, "0")).otherwise(part),
    )
    offset = F.sum("size").over(running([], natural_sort_key, "_file")) - F.col("last")
    rows_with_offset = with_group_values(
        indexed_rows, file_stats.select("_file", offset.alias("_shift")), ["_file"]
    )
    return rows_with_offset.withColumn(name, F.expr("_serial + _shift")).drop(
        *helper_columns, "_shift"
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained CSV sheet with a header, keeping all columns as strings.

    Fails if a row has more or fewer fields than the header.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path, header=True, mode="FAILFAST")
    # Spreadsheet programs write a byte order mark (BOM) before the first column name.
    df = df.withColumnsRenamed({name: name.lstrip("\ufeff") for name in df.columns[:1]})
    if not df.columns or df.isEmpty():
        log.warning("The sheet at %s has no data", path)
    return blanks_to_null(df)


def read_plan_sheet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a long-format planning sheet and parse ``figure`` according to the sheet's spec.

    Other values are kept as entered. ``readable`` distinguishes a parsed figure from a default.
    """
    spec, df = SHEETS[name], read_sheet(spark, path)
    if not df.columns:
        null_string = F.lit(None).cast("string")
        df = df.withColumns(
            dict.fromkeys(["row_no", *spec.keys, "figure"], null_string)
        )
    return df.select(
        F.col("row_no").cast("long"),
        F.lit(name).alias("sheet"),
        *map(quoted, df.drop("row_no", "sheet", "figure").columns),
        as_double(spec.figure()).alias("figure"),
        number("figure", None, spec.comma).isNotNull().alias("readable"),
    )


def read_plan_sheets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union planning sheets from a name-to-path mapping. Missing key columns are null."""
    read_tasks = (
        partial(read_plan_sheet, spark, name, path) for name, path in paths.items()
    )
    df = union_by_name(run_concurrently(spark, read_tasks))
    return df.select(*df.drop("figure", "readable").columns, "figure", "readable")
