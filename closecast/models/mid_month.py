"""Mid-month forecasts of month-end volume: prediction intervals and overrun risk.

Both models are trained on the months before the current financial year and scored on its
completed months, using only records dated and loaded before the 16th of the scored month.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    FIRST_PLAN_PERIOD,
    HISTORY_START,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_KEYS,
)
from closecast.functions.numbers import as_double
from closecast.functions.periods import period_of
from closecast.models.outlook import (
    MonthSplit,
    month_exposures,
    monthly_volumes,
    with_outlook,
)
from closecast.operators.joins import pair_up
from closecast.operators.reshape import repeat_for_periods
from closecast.plans.outpatient import aggregate_targets
from closecast.runtime import run_concurrently, materialize
from closecast.sources.warehouse import Warehouse

# In order: the expected margin over the target in standard errors, the shortfall to target, the
# expected remaining volume, and whether the target is already exceeded.
RISK_FEATURES = [
    "asinh((expected_qty - target) / spread)",
    "log1p(greatest(target - known_qty, 0))",
    "log1p(expected_qty - known_qty)",
    "double(known_qty > target)",
]


def learn_month_end_interval(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, coverage: float = 0.8
) -> DataFrame:
    """Estimate a prediction interval for the month-end volume of each series and zone.

    The bounds use quantiles of the standardised residuals on the training months. Residuals are
    correlated across groups within a month, so the effective sample is just the n training
    months. To compensate, coverage is scaled by (n + 1) / n, as in conformal prediction.
    """
    warehouse = Warehouse(spark, data_dir)
    split = MonthSplit(period_of(HISTORY_START), as_of)
    keys = [*SERIES_KEYS, "zone"]
    observed, exposures = _materialize_outlook_inputs(
        monthly_volumes(warehouse, keys, split), warehouse, split
    )
    groups = observed.filter(split.is_training).select(*keys).distinct()
    volumes = repeat_for_periods(groups, split.periods).join(
        observed, [*keys, "period"], "left"
    )
    outlook_df = with_outlook(volumes, exposures, ["zone"], split)

    residual = F.expr("(final_qty - expected_qty) / spread")
    train_month_count = sum(period < split.first_scored for period in split.periods)
    adjusted_coverage = min(coverage * (1 + 1 / max(train_month_count, 1)), 1.0)
    quantile_levels = [(1 - adjusted_coverage) / 2, (1 + adjusted_coverage) / 2]
    quantiles = (
        outlook_df.filter(split.is_training)
        .agg(F.percentile_approx(residual, quantile_levels))
        .scalar()
    )
    return (
        outlook_df.filter(~split.is_training)
        .withColumn("errors", quantiles)
        .selectExpr(
            *keys,
            "period AS event_month",
            "known_qty",
            "final_qty",
            "expected_qty + errors[0] * spread AS lower_qty",
            "expected_qty + errors[1] * spread AS upper_qty",
        )
    )


def learn_overrun_risk(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the probability that each planned series and area exceeds its monthly target.

    A logistic regression maps the expected margin over the target to a probability.
    """
    warehouse = Warehouse(spark, data_dir)
    split = MonthSplit(FIRST_PLAN_PERIOD, as_of)
    targets = (
        aggregate_targets(warehouse)
        .filter(F.col("period").isin(split.periods) & (F.col("target") > 0))
        .select(*PLAN_KEYS, as_double("target").alias("target"))
    )
    observed = pair_up(
        targets,
        monthly_volumes(warehouse, [*SERIES_KEYS, *AREA_KEYS], split),
        PLAN_KEYS,
    )
    outlook_df = with_outlook(
        *_materialize_outlook_inputs(observed, warehouse, split), AREA_KEYS, split
    ).withColumn("overran", F.expr("final_qty > target"))
    risk = _fit_risk(outlook_df.filter(split.is_training)).alias("risk")
    return outlook_df.filter(~split.is_training).select(
        *PLAN_KEYS, "target", "known_qty", "overran", risk
    )


def _materialize_outlook_inputs(
    volumes: DataFrame, warehouse: Warehouse, split: MonthSplit
) -> list[DataFrame]:
    """Concurrently materialize the monthly volumes and exposures that an outlook needs."""
    return run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(volumes),
            lambda: materialize(month_exposures(warehouse, split)),
        ],
    )


def _fit_risk(train_df: DataFrame) -> Column:
    """Fit the risk model and return the probability of ``overran`` as a column expression."""
    features = [F.expr(feature) for feature in RISK_FEATURES]
    examples = materialize(
        train_df.select(F.array(*features).alias("point"), "overran")
    )
    row_count, overrun_count = examples.agg(F.count("*"), F.count_if("overran")).first()
    if overrun_count in (0, row_count):
        return F.lit((overrun_count + 1) / (row_count + 2))

    labelled_df = examples.withColumns(
        {"features": array_to_vector("point"), "label": as_double("overran")}
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(labelled_df)
    terms = (
        feature * float(beta) for feature, beta in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
