"""Outpatient services: daily volume projection, allocation by area, and valuation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_KEYS,
    SERIES_AREA_KEYS,
)
from closecast.functions.numbers import as_double, safe_divide, total, truncated
from closecast.functions.periods import financial_year_start, period_of
from closecast.operators.aggregates import drop_null_keys, period_total, sum_by
from closecast.operators.allocation import allocate_by_share, with_share
from closecast.operators.columns import conform_columns, parse_dates, union_by_name
from closecast.operators.filters import (
    filter_date_range,
    select_actual_or_estimate,
    has_projection,
    in_past_period,
    lookback_start,
    may_be_in_date_range,
)
from closecast.operators.forecast import (
    month_end,
    splice_after_last_actual,
    forecast_by_weekday,
)
from closecast.operators.joins import lookup, pair_up, with_group_values
from closecast.operators.mapping import with_budget_series
from closecast.operators.reshape import compute_subtotals
from closecast.operators.valuation import Rates, multiply_or_zero
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# Running totals are partitioned by subcategory name, so they span categories that share one.
RUNNING_TOTAL_ORDER = ["category", "event_date"]


def load_mapped_facts(warehouse: Warehouse) -> DataFrame:
    """Load every outpatient authorisation with its budget category and subcategory."""
    return with_budget_series(
        warehouse.table("outpatient_auths"),
        warehouse.codes("category"),
        warehouse.codes("subcategory"),
    )


def aggregate_facts(
    warehouse: Warehouse, as_of: date, **extra_keys: Column
) -> DataFrame:
    """Aggregate mapped facts at two grains in one scan; see ``get_totals_by_key`` and ``by_day``.

    ``history`` is the portion of ``qty`` used to compute allocation shares.
    """
    facts_df = load_mapped_facts(warehouse)
    recent_date = F.when(
        may_be_in_date_range(facts_df, lookback_start(as_of)), F.col("event_date")
    )
    facts_df = facts_df.withColumns({"event_date": recent_date, **extra_keys})
    levels = {"key": [*AREA_KEYS, "period"], "day": ["event_date"]}
    has_area = F.expr("zone IS NOT NULL AND subzone IS NOT NULL")
    history = total("qty", where=has_area & in_past_period(as_of)).alias("history")
    group_keys = [*SERIES_KEYS, *extra_keys]
    totals_df = compute_subtotals(
        drop_null_keys(facts_df, SERIES_KEYS),
        group_keys,
        levels,
        total("qty").alias("qty"),
        history,
    )
    return materialize(parse_dates(totals_df))


def get_totals_by_key(totals_df: DataFrame) -> DataFrame:
    """Return the totals per series, area and period."""
    return drop_null_keys(totals_df.filter("level = 'key'"), PLAN_KEYS)


def by_day(totals_df: DataFrame) -> DataFrame:
    """Return the totals per series and recent day, repartitioned once for all forecast steps."""
    return totals_df.filter("level = 'day'").repartition("subcategory")


def aggregate_targets(warehouse: Warehouse) -> DataFrame:
    """Return each plan key's total ``target``, row count (``listings``) and ``first_row_no``."""
    return (
        drop_null_keys(warehouse.sheet("outpatient"), PLAN_KEYS)
        .groupBy(*PLAN_KEYS)
        .agg(
            F.sum("figure").alias("target"),
            F.count("*").alias("listings"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def aggregate_recent_days(facts_df: DataFrame, as_of: date) -> DataFrame:
    """Sum ``qty`` per series and day from the start of the lookback, including the run date."""
    return sum_by(
        filter_date_range(facts_df, since=lookback_start(as_of)),
        [*SERIES_KEYS, "event_date"],
        "qty",
    )


def project_daily_volume(
    warehouse: Warehouse, facts_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute the month's daily actuals, forecasts and running totals from mapped facts."""
    forecast_df = forecast_by_weekday(
        aggregate_recent_days(facts_df, as_of),
        warehouse.special_days(),
        SERIES_KEYS,
        as_of,
    )
    return splice_after_last_actual(
        forecast_df, ["subcategory"], RUNNING_TOTAL_ORDER, as_of
    )


def build_daily_report(
    warehouse: Warehouse, facts_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the daily report from mapped facts."""
    projection_df = project_daily_volume(warehouse, facts_df, as_of)
    targets_df = period_total(
        warehouse.sheet("outpatient"), ["subcategory"], "figure", as_of
    )
    return projection_df.join(targets_df, "subcategory", "left").select(
        *projection_df.columns, truncated(F.col("figure")).alias("target")
    )


def get_month_end_projections(daily_report_df: DataFrame) -> DataFrame:
    """Return each subcategory's projected ``month_end`` volume."""
    return month_end(daily_report_df, ["subcategory"], RUNNING_TOTAL_ORDER)


def compute_area_shares(facts_df: DataFrame, as_of: date) -> DataFrame:
    """Compute past-period volume (``history``) and subcategory ``share`` per series and area."""
    history = total("qty", where=in_past_period(as_of)).alias("history")
    history_df = (
        drop_null_keys(facts_df, PLAN_KEYS).groupBy(*SERIES_AREA_KEYS).agg(history)
    )
    return with_share(history_df, ["subcategory"], "history")


def compute_area_estimates(
    facts_df: DataFrame, daily_report_df: DataFrame, as_of: date
) -> DataFrame:
    """Allocate each subcategory's month-end projection to its series and areas as ``estimate``."""
    shares_df = with_group_values(
        compute_area_shares(facts_df, as_of),
        get_month_end_projections(daily_report_df),
        ["subcategory"],
    )
    estimate = allocate_by_share("month_end", F.col("share")).alias("estimate")
    return shares_df.select(*SERIES_AREA_KEYS, "share", "month_end", estimate)


def build_allocation(
    warehouse: Warehouse, totals_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute target, actual and projected volume per plan key, counted once per plan row.

    Targets and totals are combined in one shuffle by series and area. History and prices then
    reuse that partitioning, and the small per-subcategory table is joined as a lookup.
    """
    daily_totals_df = by_day(totals_df)
    month_end_df = get_month_end_projections(
        project_daily_volume(warehouse, daily_totals_df, as_of)
    )
    history_totals_df = daily_totals_df.groupBy("subcategory").agg(
        F.sum("history").alias("group_total")
    )
    subcategories_df = materialize(
        pair_up(month_end_df, history_totals_df, ["subcategory"], "inner")
    )

    targets_df = drop_null_keys(warehouse.sheet("outpatient"), PLAN_KEYS)
    combined_df = union_by_name(
        [targets_df, get_totals_by_key(totals_df).select(*PLAN_KEYS, "qty", "history")]
    )
    plan_df = (
        combined_df.repartition(*SERIES_AREA_KEYS)
        .groupBy(*PLAN_KEYS)
        .agg(
            as_double(F.sum("figure")).alias("target"),
            F.count("figure").alias("listings"),
            total("qty").alias("qty"),
            F.sum("history").alias("history"),
        )
        .withColumn(
            "history", F.sum("history").over(Window.partitionBy(*SERIES_AREA_KEYS))
        )
        .filter("listings > 0")
    )
    estimate = allocate_by_share("month_end", safe_divide("history", "group_total"))
    actual = F.col("qty")
    plan_row_count = F.col("listings")
    return lookup(plan_df, subcategories_df, ["subcategory"]).select(
        *PLAN_KEYS,
        "target",
        (actual * plan_row_count).alias("actual"),
        (select_actual_or_estimate(actual, estimate, as_of) * plan_row_count).alias(
            "projected"
        ),
    )


def rates(warehouse: Warehouse) -> Rates:
    """Load the outpatient price and multiplier sheets."""
    return Rates(
        warehouse.raw_sheet("unit_price"),
        warehouse.sheet("adjustment", figure="adjustment"),
        warehouse.sheet("conversion", figure="conversion"),
    )


def build_variance_report(priced_df: DataFrame, as_of: date) -> DataFrame:
    """Build the variance report from an allocation joined to its rates."""
    unadjusted_variance = multiply_or_zero(
        "conversion", "unit_price", F.expr("projected - target")
    )
    variance_cols = {
        "remaining": F.expr("projected - actual"),
        "valued_gap": multiply_or_zero("adjustment", unadjusted_variance),
        "valued_gap_total": unadjusted_variance,
    }
    projection_available = has_projection(as_of)
    return priced_df.select(
        *PLAN_KEYS,
        "target",
        "actual",
        "projected",
        *(
            F.when(projection_available, variance).otherwise(0).alias(name)
            for name, variance in variance_cols.items()
        ),
    )


def _in_year_to_date(as_of: date) -> Column:
    return F.col("period").between(financial_year_start(as_of), period_of(as_of))


def build_valuation_report(priced_df: DataFrame, as_of: date) -> DataFrame:
    """Build the valuation report from an allocation joined to its rates."""
    value_cols = (
        multiply_or_zero("conversion", "unit_price", volume, "adjustment").alias(
            f"{volume}_value"
        )
        for volume in ("actual", "projected", "target")
    )
    return priced_df.filter(_in_year_to_date(as_of)).select(*PLAN_KEYS, *value_cols)


def build_plan_valuation(warehouse: Warehouse) -> DataFrame:
    """Return each plan key's target with its effective rates and monetary value."""
    targets_df = aggregate_targets(warehouse).select(
        *PLAN_KEYS, as_double("target").alias("target")
    )
    target_value = multiply_or_zero(
        "conversion", "unit_price", "target", "adjustment"
    ).alias("target_value")
    priced_df = rates(warehouse).applied_to(targets_df)
    return priced_df.select(
        *PLAN_KEYS, "target", "unit_price", "adjustment", "conversion", target_value
    )


def other_services(warehouse: Warehouse) -> DataFrame:
    """Load the other services with columns renamed but codes unmapped; keep any extra columns."""
    return conform_columns(
        warehouse.with_further_columns("monthly_auths").report(
            "monthly_auths", "outpatient_other"
        ),
        renames={"src_category": "category", "src_subcategory": "subcategory"},
        first=[*PLAN_KEYS, "service_id", "service_desc"],
    )


def map_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authorisation's source codes and the budget series they map to."""
    facts_df = load_mapped_facts(Warehouse(spark, data_dir))
    return facts_df.select("auth_id", "src_category", "src_subcategory", *SERIES_KEYS)


def build_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price sheet to one row per key and month, and join both multipliers."""
    return rates(Warehouse(spark, data_dir)).card()


def outpatient_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Project each subcategory's daily volume through month end, against its target.

    The report covers the month of the latest authorisation. Days after the last one with volume
    are forecast from the weekday means of the last 30 days, scaled down on special days.
    """
    warehouse = Warehouse(spark, data_dir)
    return build_daily_report(warehouse, load_mapped_facts(warehouse), as_of)


def outpatient_allocation(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return target, actual and projected volume for every planned series, area and month.

    The current month's projection is the subcategory's month-end volume times the area's
    historical share. A key listed twice in the sheet has its volume counted twice.
    """
    warehouse = Warehouse(spark, data_dir)
    return build_allocation(warehouse, aggregate_facts(warehouse, as_of), as_of)


def _build_priced_allocation(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build the allocation with the effective price and multipliers for each row."""
    return rates(warehouse).applied_to(
        build_allocation(warehouse, aggregate_facts(warehouse, as_of), as_of)
    )


def outpatient_variance(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the allocation with the monetary variance between projection and target."""
    return build_variance_report(
        _build_priced_allocation(Warehouse(spark, data_dir), as_of), as_of
    )


def outpatient_valuation(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Value actual, projected and target volume for each month of the financial year to date."""
    warehouse = Warehouse(spark, data_dir)
    targets_df = warehouse.raw_sheet("outpatient").filter(_in_year_to_date(as_of))
    warehouse = warehouse.replacing_sheets(outpatient=targets_df)
    return build_valuation_report(_build_priced_allocation(warehouse, as_of), as_of)


def plan_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monetary value of every outpatient target, for all months in the sheets."""
    return build_plan_valuation(Warehouse(spark, data_dir))


def outpatient_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other-services report with standard column names and unchanged values."""
    return other_services(Warehouse(spark, data_dir))
