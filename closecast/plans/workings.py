"""Intermediate report calculations, exposed as tables for tracing how a value was derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_KEYS,
    SERIES_AREA_KEYS,
)
from closecast.functions.numbers import total
from closecast.functions.periods import last_closed_period
from closecast.functions.rules import first_match
from closecast.operators import forecast, reshape, run_rate
from closecast.operators.aggregates import drop_null_keys, period_total, sum_by
from closecast.operators.calendar import DAY_KINDS, with_day_flags
from closecast.operators.columns import cast_to_double, union_by_name
from closecast.operators.filters import (
    filter_date_range,
    in_current_period,
    in_past_period,
    is_valid_period,
)
from closecast.operators.joins import with_actuals
from closecast.operators.mapping import with_service_category
from closecast.operators.trailing import TRAILING_SPANS, filter_latest_periods
from closecast.plans import monthly, outpatient, supply
from closecast.sources.sheets import SHEETS
from closecast.sources.warehouse import Warehouse


def filter_lookback(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the completed days in the outpatient forecast's lookback window.

    Special days are included and flagged here, but the forecast excludes them.
    """
    warehouse = Warehouse(spark, data_dir)
    daily_volumes = filter_date_range(
        outpatient.aggregate_recent_days(
            outpatient.load_mapped_facts(warehouse), as_of
        ),
        before=as_of,
    )
    flagged = with_day_flags(daily_volumes, warehouse.special_days())
    return flagged.select("event_date", *SERIES_KEYS, "qty", "weekday", "special")


def _load_recent_history(warehouse: Warehouse, as_of: date) -> DataFrame:
    daily_volumes = outpatient.aggregate_recent_days(
        outpatient.load_mapped_facts(warehouse), as_of
    )
    return forecast.build_recent_history(
        daily_volumes, warehouse.special_days(), SERIES_KEYS, as_of
    )


def weekday_profile(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the baseline for each outpatient series and weekday (0 = Monday)."""
    history = _load_recent_history(Warehouse(spark, data_dir), as_of)
    return history.select(
        *SERIES_KEYS, F.posexplode("baselines").alias("weekday", "baseline")
    )


def apply_day_factors(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Scale each outpatient series' baseline for each special day in the current month."""
    warehouse = Warehouse(spark, data_dir)
    month_days = forecast.expand_to_month_days(
        _load_recent_history(warehouse, as_of), F.lit(as_of)
    )
    return (
        with_day_flags(month_days, warehouse.special_days())
        .filter("special")
        .selectExpr(
            "event_date", *SERIES_KEYS, *DAY_KINDS, "baselines[weekday] AS baseline"
        )
        .withColumn("forecast", forecast.scale_for_special_days(F.col("baseline")))
    )


def historical_share(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each area's share of its outpatient subcategory's volume in prior periods."""
    return outpatient.compute_area_shares(
        outpatient.load_mapped_facts(Warehouse(spark, data_dir)), as_of
    )


def allocate_by_share(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Allocate the outpatient month-end projection to areas, including those without a target."""
    warehouse = Warehouse(spark, data_dir)
    fact_totals = outpatient.aggregate_facts(warehouse, as_of)
    daily_projection = outpatient.project_daily_volume(
        warehouse, outpatient.by_day(fact_totals), as_of
    )
    return outpatient.compute_area_estimates(
        outpatient.get_totals_by_key(fact_totals), daily_projection, as_of
    )


def target_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each outpatient target sheet row, as entered, to the actual volume for its key."""
    warehouse = Warehouse(spark, data_dir)
    targets = cast_to_double(warehouse.sheet("outpatient", figure="target"), "target")
    joined = with_actuals(
        targets, outpatient.load_mapped_facts(warehouse), PLAN_KEYS, "qty"
    )
    return joined.selectExpr("row_no", *PLAN_KEYS, "target", "qty AS actual")


def period_target_total(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the current month's company-wide target per area-level sheet and subcategory."""
    warehouse = Warehouse(spark, data_dir)
    targets = union_by_name(
        warehouse.sheet(name, figure="target").withColumn("sheet", F.lit(name))
        for name in ("outpatient", "pharmacy_qty", "pharmacy_spend")
    )
    return cast_to_double(
        period_total(targets, ["sheet", "subcategory"], "target", as_of), "target"
    )


def prior_period_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates for each priced outpatient target, using the prior month's conversion."""
    warehouse = Warehouse(spark, data_dir)
    target_keys = outpatient.aggregate_targets(warehouse).select(*PLAN_KEYS)
    priced_targets = (
        outpatient.rates(warehouse)
        .applied_to(target_keys)
        .filter("unit_price IS NOT NULL")
    )
    return priced_targets.select(*PLAN_KEYS, "unit_price", "adjustment", "conversion")


def unpivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the unit price and usage rate sheets, returning each cell's raw and parsed values."""
    warehouse = Warehouse(spark, data_dir)
    keys = ["row_no", "sheet", *SERIES_AREA_KEYS]
    sheets = (
        reshape.unpivot_periods(warehouse.raw_sheet(name), keys, "cell").withColumn(
            "figure", SHEETS[name].figure("cell")
        )
        for name in ("unit_price", "usage_rate")
    )
    return cast_to_double(union_by_name(sheets), "figure")


def filter_periods(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Sum outpatient volume per period, labeled closed, settling, current, future or malformed."""
    status = first_match(
        {
            "malformed": ~is_valid_period(),
            "closed": F.col("period") <= last_closed_period(as_of),
            "settling": in_past_period(as_of),
            "current": in_current_period(as_of),
        },
        otherwise="future",
    )
    return (
        drop_null_keys(Warehouse(spark, data_dir).table("outpatient_auths"), ["period"])
        .groupBy("period")
        .agg(
            status.alias("status"),
            F.count("*").alias("row_count"),
            total("qty").alias("qty"),
        )
    )


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned supply orders with their supply class."""
    orders = supply.load_classified_orders(Warehouse(spark, data_dir))
    return cast_to_double(orders, "qty", "amount").select(
        "auth_id",
        "event_date",
        "supply_kind",
        "creditor_id",
        *supply.TARGET_KEYS,
        "qty",
        "amount"
    )


def business_day_run_rate(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the current month's drugstore spend, elapsed business days and run rate per origin."""
    warehouse = Warehouse(spark, data_dir)
    daily_spend = supply.aggregate_daily_spend(
        supply.load_current_drugstore_orders(warehouse, as_of)
    )
    month_calendar = run_rate.first_month_calendar(
        daily_spend, warehouse.special_days(), as_of
    )
    return cast_to_double(
        run_rate.compute_run_rate(daily_spend, month_calendar, "origin"), "amount"
    )


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped disability service's monthly volume, category and mapping row count."""
    warehouse = Warehouse(spark, data_dir)
    volumes = sum_by(
        monthly.disability_orders(warehouse), ["service_id", "period"], "qty"
    )
    return cast_to_double(
        with_service_category(volumes, warehouse.codes("service")), "qty"
    )


def latest_n_periods(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    num_periods: int = max(TRAILING_SPANS),
) -> DataFrame:
    """Return the monthly totals used in each prosthesis trailing average, ranked newest first."""
    group_keys = [*AREA_KEYS, "origin"]
    orders = monthly.prosthesis_orders(Warehouse(spark, data_dir)).filter(
        ~in_current_period(as_of)
    )
    monthly_totals = sum_by(orders, [*group_keys, "period"], "qty", "amount")
    return cast_to_double(
        filter_latest_periods(monthly_totals, group_keys, num_periods), "qty", "amount"
    )
