"""Conform and clean DataFrame columns. None of these transformations trigger a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from closecast.functions.cells import parse_iso_date, number, strip
from closecast.functions.numbers import as_double, null_to_zero


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], first: Sequence[str]
) -> DataFrame:
    """Rename columns and move those in ``first`` to the front, preserving the order of the rest."""
    renamed = df.withColumnsRenamed(dict(renames))
    column_order = [*first, *(name for name in renamed.columns if name not in first)]
    return renamed.select(*map(quoted, column_order))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def strip_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumns({key: strip(key) for key in keys})


def parse_numbers(df: DataFrame, *columns: str, default: int | None = 0) -> DataFrame:
    """Parse string columns as exact numbers. Non-string columns are left unchanged."""
    return df.withColumns(
        {name: number(name, default) for name in columns if is_string_column(df, name)}
    )


def parse_dates(df: DataFrame, name: str = "event_date") -> DataFrame:
    """Parse a string column as dates, null if invalid. A non-string column is left unchanged."""
    return (
        df.withColumn(name, parse_iso_date(name)) if is_string_column(df, name) else df
    )


def with_parsed_columns(df: DataFrame, **parse_exprs: Column) -> DataFrame:
    """Replace columns with their parsed values ahead of a filter.

    Predicate pushdown inlines a column's expression into every condition that references it.
    Wrapping the expression in a single-row generator ensures the string is parsed only once.
    """
    for name, expr in parse_exprs.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact numeric columns to double for reporting. Apply last, after all aggregation."""
    return df.withColumns({name: as_double(name) for name in columns})


def fill_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: null_to_zero(name) for name in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
