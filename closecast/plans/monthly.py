"""Disability and prosthesis: service lines reported only monthly, with trailing averages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, RUN_DATE
from closecast.operators.aggregates import sum_by
from closecast.operators.columns import cast_to_double, parse_numbers, strip_keys
from closecast.operators.mapping import with_service_category
from closecast.operators.trailing import with_trailing_averages
from closecast.sources.warehouse import Warehouse


def disability_orders(warehouse: Warehouse) -> DataFrame:
    """Load and parse the disability orders. An unparseable ``order_type`` is left null."""
    raw_df = strip_keys(
        warehouse.report("monthly_auths", "disability"), "period", "service_id"
    )
    parsed_df = parse_numbers(parse_numbers(raw_df, "qty"), "order_type", default=None)
    service_cols = ["service_id", "service_desc"]
    return parsed_df.select(
        "period", *AREA_KEYS, "order_type", *service_cols, "qty", "loaded_at"
    )


def prosthesis_orders(warehouse: Warehouse) -> DataFrame:
    """Load and parse the prosthesis orders."""
    raw_df = strip_keys(warehouse.report("monthly_auths", "prosthesis"), "period")
    parsed_df = parse_numbers(raw_df, "qty", "amount")
    return parsed_df.select(
        "period", *AREA_KEYS, "origin", "qty", "amount", "loaded_at"
    )


def disability(
    orders_df: DataFrame, service_map_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the disability report from parsed orders and the service mapping."""
    group_keys = ["service_category", *AREA_KEYS]
    mapped_df = with_service_category(orders_df, service_map_df).withColumn(
        "qty", F.expr("qty * listings")
    )
    report_df = with_trailing_averages(
        sum_by(mapped_df, [*group_keys, "period"], "qty"), group_keys, ["qty"], as_of
    )
    return cast_to_double(report_df, "qty").selectExpr("'disability' AS category", "*")


def prosthesis(orders_df: DataFrame, as_of: date) -> DataFrame:
    """Build the prosthesis report from parsed orders."""
    measures = ["qty", "amount"]
    monthly_df = sum_by(orders_df, [*AREA_KEYS, "period", "origin"], *measures)
    report_df = with_trailing_averages(
        monthly_df, [*AREA_KEYS, "origin"], measures, as_of
    )
    return cast_to_double(report_df, *measures).selectExpr(
        "'prosthesis' AS category", "*"
    )


def disability_monthly(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return monthly volume per service category and area, with 6- and 12-period averages.

    Unmapped services are excluded, and a service listed twice in the mapping is counted twice.
    """
    warehouse = Warehouse(spark, data_dir)
    return disability(disability_orders(warehouse), warehouse.codes("service"), as_of)


def prosthesis_monthly(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Monthly volume and spend per area and origin, with 6- and 12-period averages."""
    return prosthesis(prosthesis_orders(Warehouse(spark, data_dir)), as_of)
