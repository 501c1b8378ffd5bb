"""Models of daily outpatient volume.

Spark aggregates the facts to one row per series and day. Each series is then fitted in its own
task, so group size is bounded by the number of days regardless of the number of facts.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import HISTORY_START, RUN_DATE, SERIES_KEYS
from closecast.models import day_effects
from closecast.operators.aggregates import drop_null_keys, sum_by
from closecast.operators.calendar import DAY_KINDS, with_day_flags
from closecast.operators.filters import LOOKBACK_DAYS, filter_date_range
from closecast.operators.reshape import densify_days
from closecast.plans.outpatient import load_mapped_facts
from closecast.sources.warehouse import Warehouse


def learn_day_factors(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date = HISTORY_START,
) -> DataFrame:
    """Estimate how much each kind of special day reduces authorisation counts per category."""
    warehouse = Warehouse(spark, data_dir)
    facts = drop_null_keys(
        filter_date_range(load_mapped_facts(warehouse), since, before=as_of),
        ["category"],
    )
    counts = facts.groupBy("category", "event_date").agg(
        F.count("*").alias("row_count")
    )
    daily_df = densify_days(
        counts, ["category"], "row_count", since, as_of - timedelta(days=1)
    )

    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        flags = pdf[DAY_KINDS].to_numpy()
        row_counts = pdf["row_count"].to_numpy()
        _, factors = day_effects.fit_day_effects(
            pdf["weekday"].to_numpy(), flags, row_counts
        )
        return pd.DataFrame(
            {
                "category": pdf["category"].iloc[0],
                "kind": DAY_KINDS,
                "day_count": flags.sum(axis=0),
                "row_count": row_counts @ flags,
                "factor": np.where(flags.any(axis=0), factors, np.nan),
            }
        )

    schema = "category string, kind string, day_count bigint, row_count bigint, factor double"
    flagged_df = with_day_flags(daily_df, warehouse.special_days())
    return flagged_df.groupBy("category").applyInPandas(fit_category, schema)


def learn_daily_volume(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date = HISTORY_START,
    held_out_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return actual and predicted volume per series on a holdout of the most recent days.

    The prediction is the series' weekday and special-day baseline times its recent level.
    """
    warehouse = Warehouse(spark, data_dir)
    holdout_start = as_of - timedelta(days=held_out_days)
    totals = sum_by(
        filter_date_range(load_mapped_facts(warehouse), since, before=as_of),
        [*SERIES_KEYS, "event_date"],
        "qty",
    )
    daily_df = densify_days(
        totals, SERIES_KEYS, "qty", since, as_of - timedelta(days=1)
    )

    def forecast_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        weekday = pdf["weekday"].to_numpy()
        flags = pdf[DAY_KINDS].to_numpy()
        is_train = (pdf["event_date"] < holdout_start).to_numpy()
        volume = pdf["qty"].to_numpy(float)[is_train].clip(min=0)
        levels, factors = day_effects.fit_day_effects(
            weekday[is_train], flags[is_train], volume
        )
        baseline = levels[weekday] * day_effects.day_scale(flags, factors)
        level = day_effects.current_level(volume, baseline[is_train], held_out_days)
        scored = pdf.assign(actual=pdf["qty"], predicted=baseline * level)
        return scored.loc[
            ~is_train, ["event_date", *SERIES_KEYS, "actual", "predicted"]
        ]

    schema = "event_date date, category string, subcategory string, actual bigint, predicted double"
    trainable_df = daily_df.where(F.col("first_seen") < holdout_start)
    flagged_df = with_day_flags(trainable_df, warehouse.special_days())
    return flagged_df.groupBy(*SERIES_KEYS).applyInPandas(forecast_series, schema)
