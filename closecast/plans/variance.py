"""Variance-to-target reports for dashboards and budget reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    FIRST_PLAN_PERIOD,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_KEYS,
    SERIES_AREA_KEYS,
)
from closecast.functions.dates import period_index
from closecast.functions.numbers import as_double, null_to_zero, safe_divide, round_to
from closecast.functions.windows import running
from closecast.operators.columns import cast_to_double, parse_numbers, strip_keys
from closecast.operators.filters import (
    in_past_period,
    is_valid_period,
    up_to_current_period,
)
from closecast.operators.joins import with_actuals, with_group_values
from closecast.operators.ranking import top_n_per_group
from closecast.operators.reshape import align_periods, compute_subtotals
from closecast.plans import outpatient
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

ROLLUP_LEVELS = {
    "total": [],
    "category": ["category"],
    "series": SERIES_KEYS,
    "zone": ["zone"],
    "area": AREA_KEYS,
    "category_zone": ["category", "zone"],
}

# Each entry is (service line, measure, source table, report filter, value column, target sheet).
SCORECARD_SOURCES = [
    ("outpatient", "qty", "outpatient_auths", None, "qty", "outpatient"),
    ("pharmacy", "qty", "pharmacy_auths", None, "qty", "pharmacy_qty"),
    ("pharmacy", "amount", "pharmacy_auths", None, "amount", "pharmacy_spend"),
    ("supply", "amount", "supply_auths", None, "amount", "supply"),
    ("disability", "qty", "monthly_auths", "disability", "qty", None),
    ("prosthesis", "amount", "monthly_auths", "prosthesis", "amount", None),
    ("inpatient", "days", "inpatient_cases", "stay", "stay_days", "stay_days"),
    (
        "inpatient",
        "amount",
        "inpatient_cases",
        "surgery",
        "valued_amount",
        "surgery_budget",
    ),
]


def projected_deviation(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return projected outpatient volume's relative deviation from target; null if no target."""
    allocation = outpatient.outpatient_allocation(spark, data_dir, as_of)
    deviation = round_to(safe_divide("projected", "target") - 1, 6).alias("deviation")
    return allocation.filter(up_to_current_period(as_of)).select(
        *PLAN_KEYS, "target", "projected", deviation
    )


def variance_rollup(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Roll up monthly outpatient variance along the service and geography hierarchies."""
    report = outpatient.outpatient_variance(spark, data_dir, as_of).filter(
        up_to_current_period(as_of)
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("target", "actual", "projected", "valued_gap")
    )
    over_target_count = F.expr("count_if(projected > target) AS keys_over_target")
    return compute_subtotals(
        report, ["period"], ROLLUP_LEVELS, *sum_exprs, over_target_count
    )


def top_overruns(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, top_n: int = 10
) -> DataFrame:
    """Return the costliest outpatient overruns per zone and month, with their share of the total."""
    group_keys = ["period", "zone"]
    tiebreakers = [*SERIES_KEYS, "subzone"]
    measures = ["target", "projected", "valued_gap"]
    report = outpatient.outpatient_variance(spark, data_dir, as_of)
    overruns = materialize(
        report.filter("valued_gap > 0").select(*group_keys, *tiebreakers, *measures)
    )
    totals = overruns.groupBy(*group_keys).agg(
        F.sum("valued_gap").alias("all_overruns")
    )
    ranked = top_n_per_group(
        overruns,
        group_keys,
        [round_to(F.col("valued_gap"), 2).desc(), *tiebreakers],
        top_n,
    )
    share = safe_divide("valued_gap", "all_overruns").alias("overrun_share")
    return with_group_values(ranked, totals, group_keys).select(
        *group_keys, "position", *tiebreakers, *measures, share
    )


def valuation_year_to_date(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the fiscal year-to-date outpatient valuation and the fraction of budget used."""
    ytd_window = running(SERIES_AREA_KEYS, "period")
    ytd_exprs = (
        F.sum(f"{name}_value").over(ytd_window).alias(f"ytd_{name}")
        for name in ("actual", "projected", "target")
    )
    return (
        outpatient.outpatient_valuation(spark, data_dir, as_of)
        .select(*PLAN_KEYS, *ytd_exprs)
        .withColumn("budget_used", safe_divide("ytd_projected", "ytd_target"))
    )


def overrun_streaks(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, min_months: int = 3
) -> DataFrame:
    """Find series and areas over target in consecutive months, a sign the target may be wrong."""
    warehouse = Warehouse(spark, data_dir)
    is_past_plan_period = (
        is_valid_period()
        & (F.col("period") >= FIRST_PLAN_PERIOD)
        & in_past_period(as_of)
    )
    targets = (
        outpatient.aggregate_targets(warehouse)
        .filter(is_past_plan_period)
        .filter("target > 0")
    )
    joined = with_actuals(
        targets, outpatient.load_mapped_facts(warehouse), PLAN_KEYS, "qty", unique=True
    )
    # Gaps and islands: the month index minus the row number is constant over consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_AREA_KEYS).orderBy("period")
    )
    return (
        joined.filter("qty > target")
        .withColumn("streak", period_index("period") - row_number)
        .groupBy(*SERIES_AREA_KEYS, "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("months"),
            F.sum("qty").alias("actual"),
            as_double(F.sum("target")).alias("target"),
        )
        .filter(F.col("months") >= min_months)
        .drop("streak")
    )


def all_lines_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actual, target and attainment for all six service lines.

    Actuals include facts with no matching target.
    """
    warehouse = Warehouse(spark, data_dir)
    period = F.col("period").cast("string")
    source_dfs = []
    for line, measure, table, report, column, sheet in SCORECARD_SOURCES:
        keys = [F.lit(line).alias("line"), F.lit(measure).alias("measure"), period]
        facts = warehouse.report(table, report) if report else warehouse.table(table)
        source_dfs.append(
            parse_numbers(facts, column).select(
                *keys, null_to_zero(column).alias("actual")
            )
        )
        if sheet:
            source_dfs.append(
                warehouse.sheet(sheet).select(
                    *keys, null_to_zero("figure").alias("target")
                )
            )
    # Trim periods between the two aggregations: once per distinct raw value, not once per fact row.
    partial_totals = strip_keys(
        align_periods(source_dfs, ["line", "measure"]), "period"
    )
    totals = partial_totals.groupBy("line", "measure", "period").sum("actual", "target")
    scorecard = cast_to_double(totals.toDF(*partial_totals.columns), "actual", "target")
    return scorecard.withColumn("attainment", safe_divide("actual", "target"))
