"""Access to a run's inputs, stored in a folder with one table per report or workbook."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.functions.cells import strip
from closecast.operators.calendar import build_special_day_flags
from closecast.operators.columns import quoted, union_by_name
from closecast.operators.joins import coalesce_if_small
from closecast.operators.reshape import period_columns
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.table import Table
from closecast.sources.schemas import SCHEMAS, column_names
from closecast.sources.sheets import SHEETS

# Manually maintained tables that do not grow with business volume.
LOOKUP_TABLES = ("code_maps", "company_plans", "special_days")

# The wide-format table, whose sheets have one column per period.
WIDE_TABLE = "plan_grids"


def is_loaded_before(cutoff_date: date) -> Column:
    """Return a predicate for rows loaded into the warehouse before 00:00 on ``cutoff_date``."""
    return F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz")


@dataclass(frozen=True)
class Warehouse:
    """Reads ``<folder>/<table>.parquet``, which may be a file or a directory.

    Tables and individual sheets stored under ``<folder>/loaded`` override those source files.
    The source files are never modified, and need not exist when overridden. If ``folder`` is
    read-only, set ``loaded_folder`` to store loaded data elsewhere.
    """

    spark: SparkSession
    folder: str
    horizon: date | None = None
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)
    sheet_stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)
    loaded_folder: str | None = None

    def known_before(self, cutoff_date: date | None) -> Warehouse:
        """Return the warehouse as of the start of ``cutoff_date``, for replaying a past run."""
        return replace(self, horizon=cutoff_date)

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, for example by staging tables."""
        return replace(self, stand_ins={**self.stand_ins, **tables})

    def replacing_sheets(self, **sheets: DataFrame) -> Warehouse:
        """Return a copy with the given planning sheets overridden."""
        return replace(self, sheet_stand_ins={**self.sheet_stand_ins, **sheets})

    def has(self, name: str) -> bool:
        """Return whether the table exists as an override, loaded data or source files."""
        return (
            name in self.stand_ins
            or self._loaded(name).exists()
            or self._has_files(name)
        )

    def with_further_columns(self, name: str) -> Warehouse:
        """Return a copy in which the table includes undeclared columns from any of its files."""
        return self.replacing(**{name: self._read(name, all_columns=True)})

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared columns, or with all columns for the wide table."""
        df = self.stand_ins.get(name)
        if df is None:
            df = self._read(name, all_columns=name == WIDE_TABLE)
        if name in LOOKUP_TABLES:
            df = coalesce_if_small(df)
        if self.horizon and "loaded_at" in df.columns:
            df = df.filter(is_loaded_before(self.horizon))
        return df

    def report(self, table: str, name: str) -> DataFrame:
        """Read one report from a table that holds several."""
        return self.table(table).filter(F.col("report") == name)

    def raw_sheet(self, name: str) -> DataFrame:
        """Read an unparsed planning sheet. A wide sheet has only its own period columns."""
        if name in self.sheet_stand_ins:
            return self.sheet_stand_ins[name]
        table = SHEETS[name].table
        if table == WIDE_TABLE and table not in self.stand_ins:
            return self._read(table, all_columns=True, sheet=name).filter(
                F.col("sheet") == name
            )
        return self.table(table).filter(F.col("sheet") == name)

    def sheet(self, name: str, figure: str = "figure") -> DataFrame:
        """Read a long-format planning sheet: ``row_no``, its keys and its figure as a decimal."""
        spec = SHEETS[name]
        keys = [strip(key).alias(key) if spec.padded else key for key in spec.keys]
        return self.raw_sheet(name).select("row_no", *keys, spec.figure().alias(figure))

    def plan_periods(self) -> list[str]:
        """Return the months covered by the plan, based on the wide sheets' period columns."""
        return sorted(period_columns(self.table(WIDE_TABLE)))

    def codes(self, name: str) -> DataFrame:
        """Read a lookup sheet from ``code_maps``."""
        return self.table("code_maps").filter(F.col("sheet") == name)

    def special_days(self) -> DataFrame:
        """Return one row per day of reduced activity, with a flag for each kind."""
        return build_special_day_flags(self.table("special_days"))

    def store_table(self, name: str, df: DataFrame) -> int:
        """Overwrite the table and return the row count. On failure, the old data is preserved."""
        loaded_table = self._loaded(name)
        return loaded_table.replace(df, loaded_table.notes() | {"whole": True})

    def store_sheet(self, table: str, name: str, df: DataFrame) -> int:
        """Overwrite one sheet of a table, preserving the others, and return its row count."""
        loaded_table = self._loaded(table)
        metadata = loaded_table.notes()
        sheet_columns = metadata.get("sheets", {}) | {name: df.columns}
        return loaded_table.replace_slices(
            [name], df, metadata | {"sheets": sheet_columns}
        )

    def _loaded(self, name: str) -> Table:
        partition_by = F.col("sheet") if "sheet" in column_names(name) else None
        base_path = self.loaded_folder or f"{self.folder}/loaded"
        return Table(self.spark, f"{base_path}/{name}", partition_by)

    def _has_files(self, name: str) -> bool:
        return f"{name}.parquet" in JournaledFolder(self.spark, self.folder).children()

    def _read(
        self, name: str, all_columns: bool, sheet: str | None = None
    ) -> DataFrame:
        """Read a table from loaded data and source files, or only the part that holds ``sheet``."""
        loaded_table = self._loaded(name)
        metadata = loaded_table.notes()
        if not metadata:
            return self._files(name, all_columns)
        df, sheet_columns = loaded_table.read(), metadata.get("sheets", {})
        if sheet in sheet_columns:
            return df.select(
                *(
                    quoted(column)
                    for column in sheet_columns[sheet]
                    if column in df.columns
                )
            )
        if "whole" not in metadata and self._has_files(name):
            source_sheets = self._files(name, all_columns).filter(
                ~F.col("sheet").isin(list(sheet_columns))
            )
            df = source_sheets if sheet else union_by_name([source_sheets, df])
        return df if all_columns else df.select(*column_names(name))

    def _files(self, name: str, all_columns: bool) -> DataFrame:
        path, schema = f"{self.folder}/{name}.parquet", SCHEMAS[name]
        if all_columns:
            inferred_schema = self.spark.read.parquet(path, mergeSchema=True).schema
            columns = {
                column.name: column
                for column in [*inferred_schema, *StructType.fromDDL(schema)]
            }
            schema = StructType(list(columns.values()))
        return self.spark.read.schema(schema).parquet(path)
