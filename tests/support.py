"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast import catalog
from closecast.functions.periods import period_range
from closecast.sources.schemas import SCHEMAS

# Default values for non-nullable columns, unless a test overrides them.
REQUIRED_COLUMN_DEFAULTS = {"loaded_at": datetime(2025, 1, 1), "feed": "pharmacy"}
AUTO_INCREMENT_COLUMNS = ("row_no", "auth_id", "case_id")


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write dict rows as Parquet. IDs auto-increment and omitted nullable columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows, records = list(rows), []
    if table == "plan_grids":
        period_cols = {name for row in rows for name in row if name[1:].isdecimal()}
        for name in sorted(
            period_cols | {f"p{period}" for period in period_range("202507", "202703")}
        ):
            schema = schema.append(pa.field(name, pa.string()))
    for row_id, row in enumerate(rows, start=1):
        assert set(row) <= set(
            schema.names
        ), f"{table} has no {set(row) - set(schema.names)}"
        records.append(
            REQUIRED_COLUMN_DEFAULTS
            | dict.fromkeys(AUTO_INCREMENT_COLUMNS, row_id)
            | dict(row)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a test warehouse and return its path. Unspecified tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def date_range(start_date: str, end_date: str) -> list[date]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture the intermediate DataFrames written as Parquet inside the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the DataFrame is collected."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def get_report_sql(report_name: str) -> str | None:
    """Return the query from a report's companion SQL module, or None if it has no such module."""
    module_name = f"{catalog.reports()[report_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), f"{report_name.upper()}_SQL")


def run_sql(
    query: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        assert columns is None or result.columns == list(columns), (
            result.columns,
            columns,
        )
        return result.fetchall()


def assert_matches_sql(rows: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(rows.collect(), run_sql(query, data_dir, rows.columns))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
