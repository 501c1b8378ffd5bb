"""Closed-form trend models for unit cost growth and smoothed monthly volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, HISTORY_START, RUN_DATE
from closecast.functions.periods import period_of, period_range
from closecast.operators.aggregates import drop_null_keys, sum_by
from closecast.operators.columns import parse_numbers, strip_keys
from closecast.operators.filters import filter_date_range
from closecast.plans.pharmacy import load_costed_prescriptions
from closecast.sources.warehouse import Warehouse

DAYS_PER_MONTH = 30

SMOOTHED_REPORTS = ["disability", "prosthesis"]
ALPHAS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

# MSEs within this relative tolerance of the minimum are tied; the smallest alpha is chosen.
MSE_TOLERANCE = 1e-9


def learn_unit_cost_trend(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the current cost per pack and its monthly growth for each subcategory and zone.

    Both come from a single-pass least-squares regression of log unit cost on time.
    """
    keys = ["subcategory", "zone"]
    prescriptions = filter_date_range(
        load_costed_prescriptions(Warehouse(spark, data_dir)), before=as_of
    )
    points = drop_null_keys(prescriptions, keys).select(
        *keys,
        F.log("unit_cost").alias("y"),
        F.datediff("event_date", F.lit(as_of)).alias("x"),
    )
    has_multiple_dates = F.min("x") < F.max("x")
    return points.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.when(has_multiple_dates, F.exp(F.regr_intercept("y", "x"))).alias(
            "current_cost"
        ),
        F.when(
            has_multiple_dates, F.exp(F.regr_slope("y", "x") * DAYS_PER_MONTH)
        ).alias("monthly_factor"),
    )


def smoothed_monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date = HISTORY_START,
) -> DataFrame:
    """Forecast this month's disability and prosthesis volume per area by exponential smoothing.

    Each area uses the ``alpha`` with the lowest one-month-ahead mean squared error.
    """
    keys = ["report", *AREA_KEYS]
    periods = period_range(period_of(since), period_of(as_of, -1))
    auths = Warehouse(spark, data_dir).table("monthly_auths")
    facts = parse_numbers(strip_keys(auths, "period"), "qty").filter(
        F.col("report").isin(SMOOTHED_REPORTS) & F.col("period").isin(periods)
    )
    series = (
        sum_by(facts, [*keys, "period"], "qty")
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(period, double(qty)))) AS by_period"
            )
        )
        .withColumns(
            {"periods": F.lit(periods).cast("array<string>"), "alphas": F.lit(ALPHAS)}
        )
        .withColumn(
            "volumes", F.expr("transform(periods, p -> coalesce(by_period[p], 0))")
        )
    )
    fits = F.expr("""
        transform(alphas, alpha -> aggregate(
            volumes,
            named_struct('level', volumes[0], 'squares', 0D),
            (fit, volume) -> named_struct(
                'level', fit.level + alpha * (volume - fit.level),
                'squares', fit.squares + (volume - fit.level) * (volume - fit.level)),
            fit -> named_struct(
                'alpha', alpha,
                'mse', fit.squares / greatest(size(volumes) - 1, 1),
                'forecast', fit.level)))""")
    best_fit = f"filter(fits, fit -> fit.mse <= array_min(fits.mse) * (1 + {MSE_TOLERANCE}))[0]"
    return series.withColumn("fits", fits).selectExpr(
        *keys, f"inline(array({best_fit}))"
    )
