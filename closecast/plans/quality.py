"""Data quality checks for inputs that the reports would drop, double-count or value at zero."""

import logging
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, PLAN_KEYS, RUN_DATE, SERIES_AREA_KEYS
from closecast.functions.cells import parse_iso_date, number, strip
from closecast.functions.numbers import total
from closecast.functions.rules import first_match
from closecast.functions.windows import running
from closecast.operators.aggregates import distinct_keys, drop_null_keys, last_by
from closecast.operators.checks import digest, orphans, find_unmatched_keys
from closecast.operators.columns import cast_to_double, fill_zero, union_by_name
from closecast.operators.filters import (
    in_current_period,
    is_valid_period,
    up_to_current_period,
)
from closecast.operators.joins import lookup, pair_up
from closecast.operators.reshape import period_columns
from closecast.plans.monthly import disability_orders
from closecast.plans.outpatient import load_mapped_facts, aggregate_targets, rates
from closecast.plans.pharmacy import prescriptions
from closecast.runtime import run_concurrently, materialize, new_scratch_path
from closecast.sinks.table import Table
from closecast.sources.sheets import SHEETS
from closecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINDING_COLUMNS = ["check_name", "position", "finding", "qty", "findings", "not_shown"]
MULTIPLIER_CHECK = "outpatient_keys_without_multiplier"

# String columns that are parsed as dates or numbers during cleaning.
AUDITED_COLUMNS = {
    "outpatient_auths": ["event_date"],
    "pharmacy_auths": ["event_date", "qty", "amount"],
    "supply_auths": ["event_date", "qty", "amount"],
    "credit_notes": ["event_date", "credit_amount"],
    "monthly_auths": ["order_type", "qty", "amount"],
}


def _find_outpatient_orphans(warehouse: Warehouse) -> DataFrame:
    sheets = {
        "outpatient_targets": warehouse.raw_sheet("outpatient"),
        "outpatient_prices": warehouse.raw_sheet("unit_price"),
    }
    return orphans(warehouse.table("outpatient_auths"), sheets, AREA_KEYS)


def _find_pharmacy_orphans(warehouse: Warehouse) -> DataFrame:
    sheets = {
        "pharmacy_qty_targets": warehouse.raw_sheet("pharmacy_qty"),
        "pharmacy_spend_targets": warehouse.raw_sheet("pharmacy_spend"),
    }
    return orphans(prescriptions(warehouse), sheets, AREA_KEYS)


def _find_unpriced_keys(warehouse: Warehouse) -> DataFrame:
    # Each row of the wide price sheet covers all of its periods, so no unpivot is needed.
    prices = warehouse.raw_sheet("unit_price").withColumn("in_plan", F.lit(True))
    in_plan = F.col("period").isin(list(period_columns(prices)))
    targets = warehouse.raw_sheet("outpatient").withColumn("in_plan", in_plan)
    unpriced = find_unmatched_keys(targets, prices, [*SERIES_AREA_KEYS, "in_plan"])
    return unpriced.groupBy(*PLAN_KEYS).agg(F.min("row_no").alias("first_row_no"))


def _find_keys_without_multiplier(warehouse: Warehouse) -> DataFrame:
    priced_targets = rates(warehouse).applied_to(
        cast_to_double(aggregate_targets(warehouse), "target")
    )
    missing_flags = (
        F.isnull(name).alias(f"missing_{name}") for name in ("adjustment", "conversion")
    )
    return priced_targets.select(
        *PLAN_KEYS, "first_row_no", "target", "unit_price", *missing_flags
    ).filter("unit_price IS NOT NULL AND (missing_adjustment OR missing_conversion)")


def _format_key_findings(check_name: str, keys: DataFrame) -> DataFrame:
    return keys.select(
        F.lit(check_name).alias("check_name"),
        F.array_join(F.array(*PLAN_KEYS), " | ", null_replacement="").alias("finding"),
        "first_row_no",
        *(F.lit(None).cast("string").alias(name) for name in AREA_KEYS),
        F.lit(None).cast("double").alias("qty"),
    )


def _format_area_findings(areas: DataFrame) -> DataFrame:
    return areas.withColumns(
        {
            "finding": F.concat_ws(" / ", *AREA_KEYS),
            "first_row_no": F.lit(None).cast("long"),
        }
    )


def outpatient_findings(warehouse: Warehouse) -> DataFrame:
    """Find areas without targets or prices, and target keys without a price."""
    unpriced = _format_key_findings(
        "outpatient_unpriced_keys", _find_unpriced_keys(warehouse)
    )
    return union_by_name(
        [_format_area_findings(_find_outpatient_orphans(warehouse)), unpriced]
    )


def check_multipliers(warehouse: Warehouse) -> DataFrame:
    """Find priced target keys that are missing an adjustment or conversion multiplier."""
    return _format_key_findings(
        MULTIPLIER_CHECK, _find_keys_without_multiplier(warehouse)
    )


def pharmacy_findings(warehouse: Warehouse) -> DataFrame:
    """Find areas that are missing from either pharmacy target sheet."""
    return _format_area_findings(_find_pharmacy_orphans(warehouse))


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Summarize findings, ordering areas alphabetically and keys by sheet row number."""
    return digest(findings, [*AREA_KEYS, "first_row_no"]).select(*FINDING_COLUMNS)


def log_findings(findings: DataFrame) -> None:
    """Log one warning for each check with findings. Findings never fail a run."""
    summary_rows = sorted(summarize_findings(findings).collect())
    for check_name, rows in groupby(summary_rows, key=lambda row: row.check_name):
        check_rows = list(rows)
        lines = [
            row.finding + ("" if row.qty is None else f": {row.qty:,.0f}")
            for row in check_rows
        ]
        if check_rows[0].not_shown:
            lines.append(f"and {check_rows[0].not_shown} more")
        log.warning(
            "%s has %d findings: %s",
            check_name,
            check_rows[0].findings,
            "; ".join(lines),
        )


def orphan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas with actuals but no entry in a target or price sheet, and the volume dropped."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        [_find_outpatient_orphans(warehouse), _find_pharmacy_orphans(warehouse)]
    )


def rezoned_subzones(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, min_rows: int = 2
) -> DataFrame:
    """Find subzones whose outpatient rows have moved to a zone other than their planned zone.

    After a rezoning, targets under ``planned_zone`` have no actuals, and the ``qty`` under
    ``current_zone`` is missing from every report. ``current_zone`` is the zone with the most rows
    for the subzone in every month since ``first_period``. Its ``row_count`` over those months
    must reach ``min_rows``, so that an isolated row is not mistaken for a rezoning.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.table("outpatient_auths").filter(
        is_valid_period() & up_to_current_period(as_of)
    )
    monthly_totals = drop_null_keys(facts, AREA_KEYS).groupBy(*AREA_KEYS, "period")
    monthly_totals = monthly_totals.agg(
        F.count("*").alias("row_count"), total("qty").alias("qty")
    )
    sort_key = F.struct("row_count", "zone")
    top_zones = last_by(
        monthly_totals, ["subzone", "period"], ["zone", "row_count", "qty"], sort_key
    )
    latest_first_window = running(["subzone"], F.desc("period"))
    is_zone_unchanged = F.min("zone").over(latest_first_window) == F.max("zone").over(
        latest_first_window
    )
    current_areas = (
        top_zones.withColumn("unbroken", is_zone_unchanged)
        .filter("unbroken")
        .groupBy(*AREA_KEYS)
        .agg(
            F.min("period").alias("first_period"),
            F.sum("qty").alias("qty"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(F.col("row_count") >= min_rows)
    )
    planned_areas = distinct_keys(
        warehouse.raw_sheet("outpatient").filter(in_current_period(as_of)), AREA_KEYS
    )
    unplanned_areas = pair_up(current_areas, planned_areas, AREA_KEYS, "left_anti")
    rezoned_areas = pair_up(
        unplanned_areas,
        planned_areas.toDF("planned_zone", "subzone"),
        ["subzone"],
        "inner",
    )
    return rezoned_areas.selectExpr(
        "subzone",
        "planned_zone",
        "zone AS current_zone",
        "first_period",
        "qty",
        "row_count",
    )


def keys_without_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outpatient target keys that have no unit price and would be valued at zero."""
    return _find_unpriced_keys(Warehouse(spark, data_dir))


def keys_without_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and log priced outpatient target keys valued at zero due to a missing multiplier.

    A conversion counts as missing only if the previous month has none either.
    """
    keys = materialize(_find_keys_without_multiplier(Warehouse(spark, data_dir)))
    log_findings(_format_key_findings(MULTIPLIER_CHECK, keys))
    return keys


def findings_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each check with its finding count, first ten findings and number omitted."""
    warehouse = Warehouse(spark, data_dir)
    return summarize_findings(
        union_by_name([outpatient_findings(warehouse), pharmacy_findings(warehouse)])
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source codes missing from the lookup tables, with the volume dropped or defaulted."""
    warehouse = Warehouse(spark, data_dir)
    usage_aggs = [F.count("*").alias("row_count"), total("qty").alias("qty")]

    grouped_codes = warehouse.table("outpatient_auths").groupBy(
        "src_category", "src_subcategory"
    )
    outcome = first_match(
        {
            "dropped": F.expr("category IS NULL OR subcategory IS NULL"),
            "defaulted": F.col("defaulted"),
        }
    )
    unmapped_outpatient = (
        load_mapped_facts(
            warehouse.replacing(outpatient_auths=grouped_codes.agg(*usage_aggs))
        )
        .withColumns({"line": F.lit("outpatient"), "outcome": outcome})
        .withColumnsRenamed({"src_category": "code", "src_subcategory": "subcode"})
        .filter("outcome IS NOT NULL")
    )

    service_usage = (
        disability_orders(warehouse)
        .groupBy(F.col("service_id").alias("code"))
        .agg(*usage_aggs)
    )
    mapped_codes = warehouse.codes("service").filter("mapped_to IS NOT NULL")
    unmapped_disability = lookup(
        service_usage,
        mapped_codes.select(strip("code").alias("code")),
        ["code"],
        "left_anti",
    ).withColumns({"line": F.lit("disability"), "outcome": F.lit("dropped")})

    unmapped = cast_to_double(
        union_by_name([unmapped_outpatient, unmapped_disability]), "qty"
    )
    return unmapped.select("line", "code", "subcode", "outcome", "row_count", "qty")


def duplicate_sheet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the area-level sheets and flag those with conflicting values."""
    decimal_comma_sheets = [
        name
        for name, sheet in SHEETS.items()
        if sheet.table == "subzone_plans" and sheet.comma
    ]
    figure = F.when(
        F.col("sheet").isin(decimal_comma_sheets), number("figure", comma=True)
    )
    return (
        Warehouse(spark, data_dir)
        .table("subzone_plans")
        .withColumn("figure", figure.otherwise(number("figure")))
        .groupBy("sheet", *PLAN_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            (F.min("figure") != F.max("figure")).alias("conflicting"),
        )
        .filter("row_count > 1")
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each period's outpatient volume between the source and the variance report."""
    warehouse = Warehouse(spark, data_dir)
    volumes = (
        load_mapped_facts(warehouse).groupBy(*PLAN_KEYS).agg(total("qty").alias("qty"))
    )
    bucket_rules = {
        "unmapped_qty": F.expr("category IS NULL OR subcategory IS NULL"),
        "keyless_qty": F.expr("zone IS NULL OR subzone IS NULL OR period IS NULL"),
        "unplanned_qty": F.expr("listings IS NULL"),
        "planned_qty": F.lit(True),
    }
    return (
        pair_up(volumes, aggregate_targets(warehouse), PLAN_KEYS)
        .withColumn("fate", first_match(bucket_rules))
        .groupBy("period")
        .agg(
            total("qty").alias("source_qty"),
            *(
                total("qty", where=F.col("fate") == bucket).alias(bucket)
                for bucket in bucket_rules
            ),
            total(F.expr("qty * (listings - 1)")).alias("doubled_qty"),
        )
    )


def unreadable_cell_audit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Count unparseable values that cleaning coerces to null or zero, and quarantine their rows.

    Rows are written unchanged to ``<quarantine_dir>/<table>``, once per unparseable value and
    tagged with its ``column_name``. ``quarantine_dir`` defaults to a scratch directory.
    """
    warehouse = Warehouse(spark, data_dir)
    column_keys = ["table_name", "column_name"]
    folder = quarantine_dir or new_scratch_path(spark, "quarantine")
    unparseable_values = run_concurrently(
        spark,
        (partial(_quarantine, warehouse, table, folder) for table in AUDITED_COLUMNS),
    )
    summary = (
        union_by_name(unparseable_values)
        .groupBy(*column_keys, "text")
        .agg(F.count("*").alias("uses"))
        .groupBy(*column_keys)
        .agg(
            F.sum("uses").alias("unreadable_count"),
            F.expr("min_by(text, struct(-uses, text)) AS commonest_unreadable"),
        )
    )
    null_counts = union_by_name(
        _count_nulls(warehouse, table) for table in AUDITED_COLUMNS
    )
    return fill_zero(null_counts.join(summary, column_keys, "left"), "unreadable_count")


def _quarantine(warehouse: Warehouse, table: str, folder: str) -> DataFrame:
    """Quarantine rows with unparseable values and return the raw ``text`` of those values."""
    failed_columns, raw_values = [], []
    for name in AUDITED_COLUMNS[table]:
        parsed = (
            parse_iso_date(name) if name == "event_date" else number(name, default=None)
        )
        failed_columns.append(F.when(F.col(name).isNotNull() & parsed.isNull(), name))
        raw_values.append(F.when(F.col("column_name") == name, F.col(name)))
    exploded = warehouse.table(table).withColumn(
        "column_name", F.explode(F.array(*failed_columns))
    )
    quarantine = Table(warehouse.spark, f"{folder}/{table}")
    quarantine.replace(exploded.filter("column_name IS NOT NULL"))
    return quarantine.read().select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.coalesce(*raw_values).alias("text"),
    )


def _count_nulls(warehouse: Warehouse, table: str) -> DataFrame:
    count_exprs = (
        F.expr(
            f"""struct('{table}' AS table_name, '{name}' AS column_name,
                          count(*) AS row_count, count(*) - count({name}) AS null_count)"""
        )
        for name in AUDITED_COLUMNS[table]
    )
    return (
        warehouse.table(table)
        .agg(F.array(*count_exprs).alias("counts"))
        .select(F.inline("counts"))
    )
