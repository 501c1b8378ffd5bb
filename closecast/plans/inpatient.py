"""Inpatient reports comparing monthly stays and surgeries with their targets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators.columns import cast_to_double
from closecast.operators.reshape import align_periods
from closecast.sources.warehouse import Warehouse


def _compare_with_targets(
    warehouse: Warehouse,
    report: str,
    actuals: Mapping[str, str],
    targets: Mapping[str, str],
) -> DataFrame:
    """Align ``actuals`` (measure to case column) and ``targets`` (measure to sheet) by period."""
    cases = warehouse.report("inpatient_cases", report).select(
        F.col("period").cast("string"),
        *(F.col(source_col).alias(name) for name, source_col in actuals.items()),
    )
    target_sheets = (
        warehouse.sheet(sheet, name).drop("row_no") for name, sheet in targets.items()
    )
    return cast_to_double(align_periods([cases, *target_sheets]), *actuals, *targets)


def build_stays_report(warehouse: Warehouse) -> DataFrame:
    """Compare hospital days and admissions with their targets for each period."""
    return _compare_with_targets(
        warehouse,
        "stay",
        actuals={"days": "stay_days", "admissions": "case_count"},
        targets={"target_days": "stay_days", "target_admissions": "stay_admissions"},
    )


def build_surgeries_report(warehouse: Warehouse) -> DataFrame:
    """Compare surgical events and their value with the target and budget for each period."""
    return _compare_with_targets(
        warehouse,
        "surgery",
        actuals={"events": "case_count", "valued_amount": "valued_amount"},
        targets={"target": "surgery_events", "budget": "surgery_budget"},
    )


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hospital days and admissions for each month with cases or a plan; gaps stay null."""
    return build_stays_report(Warehouse(spark, data_dir))


def inpatient_surgeries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report surgical events and their value for each month with cases or a plan; gaps stay null."""
    return build_surgeries_report(Warehouse(spark, data_dir))
