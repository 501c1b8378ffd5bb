"""Supply reports: creditor spend by class, the drugstore run rate, and credit notes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import RUN_DATE
from closecast.functions.cells import strip
from closecast.functions.numbers import as_double, total
from closecast.functions.rules import first_match
from closecast.functions.windows import running
from closecast.operators.aggregates import first_by, drop_null_keys, sum_by
from closecast.operators.columns import (
    cast_to_double,
    fill_zero,
    parse_dates,
    parse_numbers,
    union_by_name,
    strip_keys,
)
from closecast.operators.filters import in_current_period, may_be_current_period
from closecast.operators.joins import coalesce_if_small, lookup, with_actuals
from closecast.operators.run_rate import project_at_run_rate
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# The supply_kind value that identifies drugstore orders.
DRUGSTORE_KIND = "special medicines"
SUPPLY_CLASSES = ["drugstore", "food", "other"]
PROJECTED_ORIGINS = ["outpatient", "inpatient"]
TARGET_KEYS = ["supply_class", "origin", "period"]
DAY_KEYS = ["event_date", "origin"]


def is_drugstore() -> Column:
    return F.col("supply_kind") == DRUGSTORE_KIND


def clean_orders(auths: DataFrame) -> DataFrame:
    """Trim supply order keys and parse the date and decimal measures."""
    trimmed = strip_keys(auths, "period", "supply_kind", "origin", "creditor_id")
    return parse_numbers(parse_dates(trimmed), "qty", "amount")


def orders(warehouse: Warehouse) -> DataFrame:
    """Load and clean all supply orders."""
    return clean_orders(warehouse.table("supply_auths"))


def load_current_drugstore_orders(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Load the drugstore orders booked in the current period, used to compute the run rate."""
    candidates = warehouse.table("supply_auths").filter(may_be_current_period(as_of))
    current_orders = clean_orders(candidates).filter(
        in_current_period(as_of) & is_drugstore()
    )
    return current_orders.select("event_date", "origin", "amount", "qty")


def credit_notes(warehouse: Warehouse) -> DataFrame:
    """Load credit notes, trimming the period and parsing the date and decimal amount."""
    notes = parse_dates(strip_keys(warehouse.table("credit_notes"), "period"))
    return parse_numbers(notes, "credit_amount").select(
        "period",
        "event_date",
        "creditor_id",
        "creditor_desc",
        "document_no",
        "credit_amount",
    )


def load_classified_orders(warehouse: Warehouse) -> DataFrame:
    """Load orders with ``supply_class``: drugstore by kind, else food by creditor, else other."""
    food_creditors = warehouse.codes("food_creditor").select(
        strip("code").alias("creditor_id"), F.lit(True).alias("sells_food")
    )
    supply_class = first_match(
        {"drugstore": is_drugstore(), "food": F.col("sells_food")}, "other"
    )
    joined = lookup(orders(warehouse), food_creditors.distinct(), ["creditor_id"])
    return joined.withColumn("supply_class", supply_class).drop("sells_food")


def aggregate_orders(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Sum orders by target key in one scan, at daily grain for current-period drugstore orders."""
    day = F.when(in_current_period(as_of) & is_drugstore(), F.col("event_date"))
    grouped = load_classified_orders(warehouse).groupBy(
        *TARGET_KEYS, day.alias("event_date")
    )
    order_totals = grouped.agg(
        total("amount").alias("amount"), total("qty").alias("qty")
    )
    return coalesce_if_small(materialize(order_totals))


def aggregate_daily_spend(current_orders: DataFrame) -> DataFrame:
    """Sum spend by day and origin, materialized because the run rate reads it several times."""
    return coalesce_if_small(
        materialize(sum_by(current_orders, DAY_KEYS, "amount", "qty"))
    )


def build_daily_report(
    warehouse: Warehouse, daily_spend: DataFrame, as_of: date
) -> DataFrame:
    """Build the daily report, using each origin's first target row regardless of supply class."""
    special_days = warehouse.special_days()
    projection = project_at_run_rate(
        daily_spend, special_days, "origin", PROJECTED_ORIGINS, as_of
    )
    targets = warehouse.sheet("supply", figure="target_amount").filter(
        in_current_period(as_of)
    )
    joined = lookup(
        projection, first_by(targets, ["origin"], ["target_amount"]), ["origin"]
    )
    return cast_to_double(joined, "amount", "qty", "target_amount").select(
        "event_date",
        "origin",
        "amount",
        "qty",
        "forecast",
        "cum_actual",
        "cum_projected",
        "target_amount",
        "projected_amount",
    )


def compute_spend_by_target(
    warehouse: Warehouse, order_totals: DataFrame, daily_report: DataFrame, as_of: date
) -> DataFrame:
    """Return every supply target with its decimal actuals and ``projected_amount``."""
    targets = warehouse.sheet("supply", figure="target_amount")
    joined = with_actuals(targets, order_totals, TARGET_KEYS, "amount", "qty")
    projections = daily_report.groupBy("origin").agg(
        F.max("projected_amount").alias("month_end")
    )
    projected_amount = F.when(in_current_period(as_of), F.col("month_end")).otherwise(
        as_double("amount")
    )
    return joined.join(projections, "origin", "left").select(
        "row_no",
        F.lit("supply").alias("category"),
        *TARGET_KEYS,
        "target_amount",
        "amount",
        "qty",
        projected_amount.alias("projected_amount"),
    )


def build_general_report(spend: DataFrame) -> DataFrame:
    """Build the general report from the output of ``compute_spend_by_target``."""
    return cast_to_double(spend, "target_amount", "amount", "qty")


def drugstore(warehouse: Warehouse, spend: DataFrame) -> DataFrame:
    """Build the drugstore report from the output of ``compute_spend_by_target``.

    A period with multiple credit targets produces one row per target.
    """
    measures = ["qty", "amount", "projected_amount", "target_amount"]
    monthly_spend = sum_by(
        spend.filter("supply_class = 'drugstore'"), ["period"], *measures
    )
    notes = credit_notes(warehouse)
    spend_with_credits = with_actuals(
        monthly_spend, notes, ["period"], "credit_amount", unique=True
    )
    credit_targets = warehouse.sheet("credit", figure="credit_target").drop("row_no")
    report = fill_zero(
        lookup(spend_with_credits, credit_targets, ["period"]), "credit_target"
    )
    return cast_to_double(report, *measures, "credit_amount", "credit_target")


def supply_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return drugstore spend per day and origin, projected to month end by business days."""
    warehouse = Warehouse(spark, data_dir)
    return build_daily_report(
        warehouse,
        aggregate_daily_spend(load_current_drugstore_orders(warehouse, as_of)),
        as_of,
    )


def _project_spend(warehouse: Warehouse, as_of: date) -> DataFrame:
    order_totals = aggregate_orders(warehouse, as_of)
    daily_report = build_daily_report(
        warehouse,
        drop_null_keys(order_totals, DAY_KEYS).select(*DAY_KEYS, "amount", "qty"),
        as_of,
    )
    return compute_spend_by_target(warehouse, order_totals, daily_report, as_of)


def supply_general(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return supply spend against target per class, origin and month.

    In the current month, ``projected_amount`` repeats the origin's drugstore projection for
    every class, so it must not be summed across classes.
    """
    return build_general_report(_project_spend(Warehouse(spark, data_dir), as_of))


def supply_drugstore(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return monthly drugstore spend and target, with credit notes shown separately, not netted."""
    warehouse = Warehouse(spark, data_dir)
    return drugstore(warehouse, _project_spend(warehouse, as_of))


def supply_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all credit notes with parsed dates and amounts."""
    return cast_to_double(credit_notes(Warehouse(spark, data_dir)), "credit_amount")


def creditor_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creditor's monthly spend by class, total net of credits, and running balance."""
    warehouse = Warehouse(spark, data_dir)
    keys = ["creditor_id", "period"]
    spend = load_classified_orders(warehouse).select(*keys, "supply_class", "amount")
    notes = strip_keys(credit_notes(warehouse), "creditor_id").select(
        *keys, "credit_amount"
    )
    agg_exprs = {
        f"{name}_amount": total("amount", where=F.col("supply_class") == name)
        for name in SUPPLY_CLASSES
    } | {"credit_amount": total("credit_amount")}
    net_spend = (
        drop_null_keys(union_by_name([spend, notes]), keys)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn(
            "net_amount",
            F.expr("drugstore_amount + food_amount + other_amount - credit_amount"),
        )
        .withColumn(
            "cum_net_amount",
            F.sum("net_amount").over(running(["creditor_id"], "period")),
        )
    )
    return cast_to_double(net_spend, *agg_exprs, "net_amount", "cum_net_amount")
