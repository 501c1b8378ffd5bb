"""Pharmacy and vaccines: volume and spend against target. Only pharmacy is projected."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, PLAN_KEYS, RUN_DATE, SERIES_KEYS
from closecast.functions.cells import number
from closecast.functions.numbers import as_double, safe_divide, total, truncated
from closecast.operators.aggregates import sum_by
from closecast.operators.allocation import allocate_by_share, with_share
from closecast.operators.columns import (
    cast_to_double,
    parse_dates,
    parse_numbers,
    with_parsed_columns,
)
from closecast.operators.filters import (
    filter_date_range,
    select_actual_or_estimate,
    in_current_period,
    in_past_period,
    lookback_start,
    may_be_in_date_range,
)
from closecast.operators.forecast import (
    month_end,
    splice_at_run_date,
    forecast_by_weekday,
)
from closecast.operators.joins import coalesce_if_small, lookup, pair_up, with_actuals
from closecast.operators.valuation import project_month_end_spend, compute_unit_costs
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# The name of both the service line's category and the projected subcategory.
PHARMACY = "pharmacy"

MEASURES = ("qty", "amount")


def _is_projected() -> Column:
    return F.col("subcategory") == PHARMACY


def prescriptions(warehouse: Warehouse) -> DataFrame:
    """Load prescription lines from both feeds, parsing ``qty`` and ``amount`` as numbers."""
    return parse_numbers(warehouse.table("pharmacy_auths"), *MEASURES)


def load_costed_prescriptions(warehouse: Warehouse) -> DataFrame:
    """Load prescription lines with a positive quantity and amount, and add ``unit_cost``."""
    auths_df = warehouse.table("pharmacy_auths")
    parsed_df = with_parsed_columns(
        auths_df, qty=number("qty"), amount=number("amount")
    )
    return parsed_df.filter("qty > 0 AND amount > 0").withColumn(
        "unit_cost", safe_divide("amount", "qty")
    )


def _get_month_target(warehouse: Warehouse, sheet: str, as_of: date) -> Column:
    targets_df = warehouse.sheet(sheet).filter(
        _is_projected() & in_current_period(as_of)
    )
    return targets_df.agg(total("figure")).scalar()


def load_projected_prescriptions(warehouse: Warehouse) -> DataFrame:
    """Load prescription lines for the projected subcategory only."""
    return prescriptions(warehouse).filter(_is_projected())


def _report_start_date(as_of: date) -> date:
    # The reported month may start before the lookback window, and all its days need actuals.
    return lookback_start(as_of).replace(day=1)


def aggregate_facts(
    warehouse: Warehouse, as_of: date, measures: Sequence[str] = MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Return totals per plan key and totals per day, scanning and parsing the facts once.

    In the per-key totals, ``dated_before`` flags rows before the run date. The totals are
    materialized, so every column in ``measures`` is read and parsed even if no report uses it.
    """
    facts_df = parse_dates(prescriptions(warehouse))
    facts_df = facts_df.withColumn("dated_before", F.col("event_date") < as_of)
    # Only the few rows needed for the forecast or this month's unit cost are also summed by day.
    is_recent = in_current_period(as_of) | (
        F.col("event_date") >= _report_start_date(as_of)
    )
    levels = F.when(_is_projected() & is_recent, F.lit(["key", "day"])).otherwise(
        F.lit(["key"])
    )
    level_by_key = dict.fromkeys(["category", *AREA_KEYS, "dated_before"], "key") | {
        "event_date": "day"
    }
    group_keys = (
        F.expr(f"if(level = '{level}', {key}, NULL) AS {key}")
        for key, level in level_by_key.items()
    )
    exploded_df = facts_df.withColumn("level", F.explode(levels))
    totals_df = exploded_df.groupBy("subcategory", "period", "level", *group_keys).agg(
        *_sum_measures(measures)
    )
    totals_df = coalesce_if_small(materialize(totals_df))
    return totals_df.filter("level = 'key'"), totals_df.filter("level = 'day'")


def aggregate_outlook_days(
    warehouse: Warehouse, as_of: date, **extra_keys: Column
) -> DataFrame:
    """Compute only the daily totals needed for outlooks from ``as_of`` through month end."""
    facts_df = load_projected_prescriptions(warehouse)
    facts_df = facts_df.filter(
        in_current_period(as_of)
        | may_be_in_date_range(facts_df, _report_start_date(as_of))
    )
    grouped = facts_df.withColumns(extra_keys).groupBy(
        "subcategory", "period", "event_date", *extra_keys
    )
    return coalesce_if_small(
        materialize(parse_dates(grouped.agg(*_sum_measures(MEASURES))))
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [total(name).alias(name) for name in measures]


def build_daily_report(
    warehouse: Warehouse, facts_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the daily report from prescription lines or daily totals, using only past days."""
    facts_df = filter_date_range(
        facts_df.filter(_is_projected()), _report_start_date(as_of), before=as_of
    )
    daily_totals_df = sum_by(facts_df, ["subcategory", "event_date"], "qty")
    forecast_df = forecast_by_weekday(
        daily_totals_df, warehouse.special_days(), ["subcategory"], as_of
    )
    target = truncated(_get_month_target(warehouse, "pharmacy_qty", as_of))
    measures = ["actual", "forecast", "cum_actual", "cum_projected", "target"]
    return (
        splice_at_run_date(forecast_df, ["subcategory"], as_of)
        .withColumns({"category": F.lit(PHARMACY), "target": target})
        .select("event_date", *SERIES_KEYS, *measures)
    )


def build_volume_report(
    warehouse: Warehouse,
    key_totals_df: DataFrame,
    daily_report_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the volume report. Area shares are based on all pharmacy rows before the run date."""
    history_df = sum_by(
        key_totals_df.filter(_is_projected() & F.col("dated_before")), AREA_KEYS, "qty"
    )
    estimate = allocate_by_share(
        month_end(daily_report_df, [], ["event_date"]).scalar(),
        F.when(F.col("group_total") > 0, F.col("share")),
    )
    estimates_df = with_share(history_df, [], "qty").select(
        *AREA_KEYS, estimate.alias("estimate")
    )
    joined_df = with_actuals(
        warehouse.sheet("pharmacy_qty"), key_totals_df, PLAN_KEYS, "qty"
    )
    actual = truncated(F.col("qty"))
    projected = select_actual_or_estimate(
        actual, F.expr("coalesce(estimate, 0)"), as_of
    )
    return lookup(joined_df, estimates_df, AREA_KEYS).select(
        "row_no",
        *PLAN_KEYS,
        as_double("figure").alias("target"),
        actual.alias("actual"),
        F.when(_is_projected(), projected).otherwise(0).alias("projected"),
    )


def build_spend_outlook(
    warehouse: Warehouse,
    daily_totals_df: DataFrame,
    daily_report_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row for the run date with month-to-date, projected and target spend."""
    current_month_df = daily_totals_df.filter(
        _is_projected() & in_current_period(as_of)
    )
    is_yesterday = F.col("event_date") == as_of - timedelta(days=1)
    remaining_qty = daily_report_df.agg(
        F.expr("coalesce(max_by(cum_projected, event_date), 0)")
        - total("cum_actual", where=is_yesterday)
    ).scalar()
    projected = project_month_end_spend(
        F.col("amount"), F.col("mean_daily_cost"), remaining_qty
    )
    target = _get_month_target(warehouse, "pharmacy_spend", as_of)
    return compute_unit_costs(
        filter_date_range(current_month_df, before=as_of), []
    ).select(
        F.lit(as_of).alias("event_date"),
        as_double(F.bround("amount", 2)).alias("amount"),
        projected.alias("projected_amount"),
        as_double(F.bround(target, 2)).alias("target_amount"),
    )


def build_spend_report(
    warehouse: Warehouse, key_totals_df: DataFrame, outlook_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the spend report using the single-row result of ``build_spend_outlook``."""
    targets_df = warehouse.sheet("pharmacy_spend", figure="target_amount")
    joined_df = with_actuals(targets_df, key_totals_df, PLAN_KEYS, "amount")
    company_projection = outlook_df.select("projected_amount").scalar()
    projected = (
        F.when(in_past_period(as_of), F.col("amount"))
        .when(in_current_period(as_of) & _is_projected(), company_projection)
        .otherwise(0.0)
    )
    return cast_to_double(joined_df, "target_amount", "amount").select(
        "row_no",
        *PLAN_KEYS,
        "target_amount",
        "amount",
        projected.alias("projected_amount"),
    )


def pharmacy_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return daily pharmacy volume: actuals before ``as_of``, weekday forecasts from then on."""
    warehouse = Warehouse(spark, data_dir)
    return build_daily_report(warehouse, prescriptions(warehouse), as_of)


def pharmacy_volume(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return target and actual volume, with the month-end projection allocated by area history."""
    warehouse = Warehouse(spark, data_dir)
    key_totals_df, daily_totals_df = aggregate_facts(warehouse, as_of, ["qty"])
    return build_volume_report(
        warehouse,
        key_totals_df,
        build_daily_report(warehouse, daily_totals_df, as_of),
        as_of,
    )


def pharmacy_spend_outlook(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Project spend as month-to-date spend plus remaining volume at the mean daily cost per pack."""
    warehouse = Warehouse(spark, data_dir)
    daily_totals_df = aggregate_outlook_days(warehouse, as_of)
    return build_spend_outlook(
        warehouse,
        daily_totals_df,
        build_daily_report(warehouse, daily_totals_df, as_of),
        as_of,
    )


def pharmacy_amount(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return every spend target with its actual and projected month-end spend.

    In the current month ``projected_amount`` repeats the company-wide total on every pharmacy
    row, so it must not be summed.
    """
    warehouse = Warehouse(spark, data_dir)
    key_totals_df, daily_totals_df = aggregate_facts(warehouse, as_of)
    outlook_df = build_spend_outlook(
        warehouse,
        daily_totals_df,
        build_daily_report(warehouse, daily_totals_df, as_of),
        as_of,
    )
    return build_spend_report(warehouse, key_totals_df, outlook_df, as_of)


def pharmacy_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily and volume-weighted cost per pack for each area and month."""
    facts_df = filter_date_range(prescriptions(Warehouse(spark, data_dir)))
    return compute_unit_costs(facts_df, ["subcategory", *AREA_KEYS, "period"]).drop(
        "amount"
    )


def pharmacy_price_volume_split(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Decompose each past month's spend variance into volume and price effects."""
    warehouse = Warehouse(spark, data_dir)
    qty_targets_df, spend_targets_df = (
        sum_by(
            warehouse.sheet(sheet, target_col).filter(in_past_period(as_of)),
            PLAN_KEYS,
            target_col,
        )
        for sheet, target_col in [
            ("pharmacy_qty", "target_qty"),
            ("pharmacy_spend", "target_amount"),
        ]
    )
    targets_df = pair_up(qty_targets_df, spend_targets_df, PLAN_KEYS, "inner")
    joined_df = with_actuals(
        targets_df, prescriptions(warehouse), PLAN_KEYS, "qty", "amount", unique=True
    )
    plan_price = safe_divide("target_amount", "target_qty")
    return cast_to_double(
        joined_df, "target_qty", "target_amount", "qty", "amount"
    ).withColumns(
        {
            "volume_effect": (F.col("qty") - F.col("target_qty")) * plan_price,
            "price_effect": F.col("amount") - F.col("qty") * plan_price,
        }
    )
