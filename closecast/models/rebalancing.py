"""Rebalance targets to the observed mix using iterative proportional fitting."""

import json
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import AREA_KEYS, RUN_DATE, SERIES_KEYS, SERIES_AREA_KEYS
from closecast.functions.periods import period_of
from closecast.operators.aggregates import sum_by
from closecast.operators.filters import in_past_period
from closecast.operators.joins import with_actuals
from closecast.plans.outpatient import load_mapped_facts
from closecast.runtime import materialize
from closecast.sources.warehouse import Warehouse

# The fit has converged when every marginal total is within this relative error.
TOLERANCE = 1e-9
MAX_SWEEPS = 2000

# Anderson acceleration: number of past iterations used, and maximum extrapolation in log units.
ACCELERATION_HISTORY_SIZE = 10
MAX_EXTRAPOLATION_STEP = 2.0


def rebalance_targets(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Redistribute next month's outpatient targets by the historical mix, preserving totals.

    For every series and every area, ``balanced`` has the same sum as ``target``.
    """
    warehouse = Warehouse(spark, data_dir)
    planned = warehouse.sheet("outpatient", figure="target")
    targets = sum_by(
        planned.filter(F.col("period") == period_of(as_of, 1)),
        SERIES_AREA_KEYS,
        "target",
    )
    history = load_mapped_facts(warehouse).filter(in_past_period(as_of))
    cells = with_actuals(
        targets, history, SERIES_AREA_KEYS, "qty", unique=True
    ).selectExpr(*SERIES_AREA_KEYS, "double(target) AS target", "qty AS history")
    return fit_margins(cells.filter("target > 0 AND history > 0"))


def fit_margins(cells: DataFrame) -> DataFrame:
    """Add ``balanced``: ``history`` scaled per series and per area to match the ``target`` totals.

    An area's cells, one per series, are collected into one row, so its factor can be derived from
    the series factors. Each iteration is then a single scan that does not shuffle the cells, and
    the only parameters are one factor per series defined in the lookup sheets.
    """
    cells = materialize(cells.withColumn("series", F.to_json(F.struct(*SERIES_KEYS))))
    series_targets = dict(sorted(cells.groupBy("series").sum("target").collect()))
    series_index = (
        F.array_position(
            F.lit(list(series_targets)).cast("array<string>"), F.col("series")
        )
        - 1
    )
    areas = materialize(
        cells.withColumn("place", series_index.cast("int"))
        .groupBy(*AREA_KEYS)
        .agg(
            F.collect_list(F.struct(*SERIES_KEYS, "target", "history", "place")).alias(
                "cells"
            ),
            F.sum("target").alias("area_target"),
        )
    )

    def compute_residual(log_factors: np.ndarray) -> np.ndarray:
        fitted_totals = (
            _apply_scaling_factors(areas, log_factors)
            .groupBy("place")
            .sum("balanced")
            .collect()
        )
        return np.log(
            np.array(list(series_targets.values()))
            / [total for _, total in sorted(fitted_totals)]
        )

    log_factors = solve_scaling(compute_residual, len(series_targets))
    return _apply_scaling_factors(areas, log_factors).select(
        *SERIES_AREA_KEYS, "target", "history", "balanced"
    )


def _apply_scaling_factors(areas: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Apply the series factors to the cells, then rescale each area to its target."""
    factors = F.from_json(
        F.lit(json.dumps(np.exp(log_factors).tolist())), "array<double>"
    )
    return (
        areas.withColumn("factors", factors)
        .selectExpr(
            "*",
            "aggregate(cells, 0D, (sum, c) -> sum + c.history * factors[c.place]) AS unscaled",
        )
        .selectExpr("*", "inline(cells)")
        .selectExpr(
            "*", "history * factors[place] * area_target / unscaled AS balanced"
        )
    )


def solve_scaling(
    residual_fn: Callable[[np.ndarray], np.ndarray], num_factors: int
) -> np.ndarray:
    """Solve for the log factors at which ``residual_fn``, log(target / fitted totals), is zero.

    Fixed-point iteration (adding the residual) always converges, but slowly on sparse tables.
    Anderson acceleration extrapolates from past iterations; steps that worsen the fit are rejected.
    """
    estimate = np.zeros(num_factors)
    residual = residual_fn(estimate)
    estimates = []
    residuals = []
    for _ in range(MAX_SWEEPS):
        if np.all(np.abs(residual) <= TOLERANCE):
            return estimate
        estimates = [*estimates[-ACCELERATION_HISTORY_SIZE:], estimate]
        residuals = [*residuals[-ACCELERATION_HISTORY_SIZE:], residual]
        estimate_diffs = np.diff(estimates, axis=0).T
        residual_diffs = np.diff(residuals, axis=0).T
        correction = (estimate_diffs + residual_diffs) @ np.linalg.lstsq(
            residual_diffs, residual
        )[0]
        trial = (
            estimate
            + residual
            - correction.clip(-MAX_EXTRAPOLATION_STEP, MAX_EXTRAPOLATION_STEP)
        )
        trial_residual = residual_fn(trial)
        if correction.any() and np.ptp(trial_residual) > np.ptp(residual):
            trial = estimate + residual
            estimates = [estimate]
            residuals = [residual]
            trial_residual = residual_fn(trial)
        estimate, residual = trial, trial_residual
    raise RuntimeError(f"The margins did not settle in {MAX_SWEEPS} sweeps.")
