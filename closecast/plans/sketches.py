"""Approximate aggregations. Each task shuffles one fixed-size sketch per group, not raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.functions.dates import format_period, month_index
from closecast.operators.aggregates import drop_null_keys
from closecast.operators.columns import union_by_name
from closecast.operators.filters import filter_date_range
from closecast.plans.pharmacy import load_costed_prescriptions
from closecast.plans.supply import orders
from closecast.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
MEMBER_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Keeps the error in each creditor's count below 0.1% of the period's rows.
MAX_CREDITORS_TRACKED = 3000


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and rolling six-month distinct outpatient or pharmacy members per zone."""
    warehouse = Warehouse(spark, data_dir)
    visits = union_by_name(
        warehouse.table(name).select("zone", "event_date", "member_id")
        for name in ("outpatient_auths", "pharmacy_auths")
    )
    six_month_window = (
        Window.partitionBy("zone").orderBy(month_index("month")).rangeBetween(-5, 0)
    )
    return (
        drop_null_keys(filter_date_range(visits), ["zone", "member_id"])
        .groupBy("zone", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("member_id", MEMBER_HLL_PRECISION).alias("sketch"),
        )
        .select(
            "zone",
            format_period("month").alias("event_month"),
            "row_count",
            F.hll_sketch_estimate("sketch").alias("members"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(six_month_window)
            ).alias("members_6m"),
        )
    )


def approx_unit_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 cost per pack by subcategory, zone and month to expose outliers."""
    keys = ["subcategory", "zone", "period"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cost_quantiles = F.percentile_approx(
        "unit_cost", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        drop_null_keys(load_costed_prescriptions(Warehouse(spark, data_dir)), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            *(
                cost_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_heavy_creditors(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Estimate which creditors have at least ``min_percent`` of each month's supply orders."""
    # At most 100 / min_percent creditors can qualify. Counts are never underestimated, so twice
    # as many candidates are guaranteed to include them all.
    top_k_expr = (
        f"approx_top_k(creditor_id, {200 // min_percent}, {MAX_CREDITORS_TRACKED})"
    )
    return (
        drop_null_keys(orders(Warehouse(spark, data_dir)), ["period", "creditor_id"])
        .groupBy("period")
        .agg(F.count("*").alias("period_rows"), F.expr(top_k_expr).alias("candidates"))
        .selectExpr(
            "period", "inline(candidates) AS (creditor_id, order_count)", "period_rows"
        )
        .filter(F.col("order_count") * 100 >= F.col("period_rows") * min_percent)
    )
