"""Inputs for the next budget: planned volume, member stock, usage rates and the calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    HISTORY_START,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_AREA_KEYS,
)
from closecast.functions.dates import format_period
from closecast.functions.numbers import as_double, mean, safe_divide
from closecast.functions.periods import (
    MONTHS_TO_CLOSE,
    last_closed_period,
    last_day,
    period_of,
)
from closecast.operators.aggregates import distinct_keys, drop_null_keys
from closecast.operators.calendar import (
    DAY_KINDS,
    build_date_spine,
    number_business_days,
)
from closecast.operators.joins import lookup, with_actuals
from closecast.operators.reshape import (
    deduplicate_wide_rows,
    period_columns,
    pivot_periods,
    repeat_for_months,
    unpivot_periods,
)
from closecast.plans.outpatient import load_mapped_facts
from closecast.sources.sheets import SHEETS
from closecast.sources.warehouse import Warehouse

STOCK_KEYS = [*AREA_KEYS, "period"]


def _load_valid_stock(warehouse: Warehouse) -> DataFrame:
    return drop_null_keys(warehouse.sheet("stock"), [*STOCK_KEYS, "figure"])


def _compute_budget(
    warehouse: Warehouse, usage_rates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Unpivot a wide usage-rate sheet and compute mean ``stock`` and ``budget_qty`` per row.

    Stock is joined as one map per area before unpivoting, to avoid shuffling the unpivoted rows.
    """
    stock_by_area = (
        _load_valid_stock(warehouse)
        .filter(F.col("period").isin(list(period_columns(usage_rates))))
        .groupBy(*STOCK_KEYS)
        .agg(mean("figure").alias("stock"))
        .groupBy(*AREA_KEYS)
        .agg(F.expr("map_from_entries(collect_list(struct(period, stock))) AS stocks"))
    )
    unpivoted = unpivot_periods(
        lookup(usage_rates, stock_by_area, AREA_KEYS), [*keys, "stocks"]
    )
    rate = as_double(SHEETS["usage_rate"].figure())
    stock = F.expr("stocks[period]")
    return unpivoted.select(
        *keys, "period", stock.alias("stock"), (rate * stock).alias("budget_qty")
    )


def budget_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned services per member times mean member stock, or null if either is missing."""
    warehouse = Warehouse(spark, data_dir)
    budget = _compute_budget(
        warehouse, warehouse.raw_sheet("usage_rate"), ["row_no", *SERIES_AREA_KEYS]
    )
    return budget.drop("stock")


def pivot_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot member stock per area to one column per plan month, averaging duplicate entries."""
    warehouse = Warehouse(spark, data_dir)
    return pivot_periods(
        _load_valid_stock(warehouse), AREA_KEYS, "figure", warehouse.plan_periods()
    )


def expand_periods(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    end_date: date | None = None,
) -> DataFrame:
    """Build an empty plan with a row per observed series, area and month from the run date on.

    Includes months that start by ``end_date``, which defaults to the end of the next calendar year.
    """
    observed_keys = distinct_keys(
        load_mapped_facts(Warehouse(spark, data_dir)), SERIES_AREA_KEYS
    )
    return repeat_for_months(
        observed_keys, as_of, end_date or date(as_of.year + 1, 12, 31)
    )


def observed_usage_rate(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute observed and planned services per member per month over the closed periods."""
    warehouse = Warehouse(spark, data_dir)
    usage_rates = drop_null_keys(warehouse.raw_sheet("usage_rate"), SERIES_AREA_KEYS)
    budget = _compute_budget(
        warehouse,
        deduplicate_wide_rows(usage_rates, SERIES_AREA_KEYS),
        SERIES_AREA_KEYS,
    )
    is_closed = F.col("period") <= last_closed_period(as_of)
    closed_budget = budget.filter(is_closed).filter("budget_qty IS NOT NULL")
    return (
        with_actuals(
            closed_budget,
            load_mapped_facts(warehouse).filter(is_closed),
            PLAN_KEYS,
            "qty",
            unique=True,
        )
        .groupBy(*SERIES_AREA_KEYS)
        .agg(
            F.count("*").alias("months"),
            F.sum("stock").alias("member_months"),
            F.sum("qty").alias("actual"),
            safe_divide(F.sum("qty"), F.sum("stock")).alias("observed_rate"),
            safe_divide(F.sum("budget_qty"), F.sum("stock")).alias("planned_rate"),
        )
    )


def business_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = HISTORY_START,
    last_period: str | None = None,
) -> DataFrame:
    """Build a date dimension with special-day flags, business-day counts and periods.

    Covers whole months, through the end of the plan unless ``last_period`` is given.
    """
    warehouse = Warehouse(spark, data_dir)
    last_period = last_period or max(
        warehouse.plan_periods(), default=period_of(start_date)
    )
    date_spine = build_date_spine(
        spark, start_date.replace(day=1), last_day(last_period)
    )
    return number_business_days(date_spine, warehouse.special_days()).select(
        "event_date",
        "weekday",
        format_period("event_date").alias("period"),
        format_period("event_date", -1).alias("previous_period"),
        format_period("event_date", -MONTHS_TO_CLOSE).alias("closed_period"),
        *DAY_KINDS,
        "business_day",
        "business_days",
        "business_days_left",
    )
