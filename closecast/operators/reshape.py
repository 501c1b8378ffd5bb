"""Pivoting, unpivoting and aligning tables by period."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import date_range
from closecast.functions.numbers import mean, null_to_zero
from closecast.functions.periods import periods_starting_between
from closecast.functions.rules import first_match
from closecast.operators.aggregates import last_by
from closecast.operators.columns import conform_columns, union_by_name


def period_columns(wide_df: DataFrame) -> dict[str, str]:
    """Map each period to its column name, such as ``p202610``."""
    return {
        name[1:]: name for name in wide_df.columns if re.fullmatch(r"p[0-9]{6}", name)
    }


def unpivot_periods(
    wide_df: DataFrame, keys: Sequence[str], value_col: str = "figure"
) -> DataFrame:
    """Unpivot the period columns into rows, keeping null values.

    ``stack`` preserves the partitioning of its input, which ``DataFrame.unpivot`` would lose.
    """
    pairs = [f"'{period}', {name}" for period, name in period_columns(wide_df).items()]
    if not pairs:
        return wide_df.selectExpr(*keys, "'' AS period", f"'' AS {value_col}").limit(0)
    return wide_df.selectExpr(
        *keys, f"stack({len(pairs)}, {', '.join(pairs)}) AS (period, {value_col})"
    )


def get_period_value(wide_df: DataFrame) -> Column:
    """Select the value of the ``wide_df`` period column that matches each row's ``period``."""
    cases = [
        f"WHEN '{period}' THEN {name}"
        for period, name in period_columns(wide_df).items()
    ]
    return F.expr(f"CASE period {' '.join(cases)} END" if cases else "string(NULL)")


def deduplicate_wide_rows(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the period columns of the last row."""
    return last_by(wide_df, keys, list(period_columns(wide_df).values()))


def pivot_periods(
    df: DataFrame, keys: Sequence[str], value_col: str, periods: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with each period's mean ``value_col`` in a ``p<period>`` column."""
    wide_df = df.groupBy(*keys).pivot("period", list(periods)).agg(mean(value_col))
    return wide_df.toDF(*keys, *(f"p{period}" for period in periods))


def repeat_for_periods(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Repeat each row once per period, adding a ``period`` column."""
    return df.withColumn(
        "period", F.explode(F.lit(list(periods)).cast("array<string>"))
    )


def repeat_for_months(df: DataFrame, start: date, end: date) -> DataFrame:
    """Repeat each row once per month that starts within the range, adding a ``period`` column."""
    return repeat_for_periods(df, periods_starting_between(start, end))


def densify_days(
    daily: DataFrame, keys: Sequence[str], measure: str, start: date, end: date
) -> DataFrame:
    """Return one row per key and date in the range, filling gaps with 0 and adding ``first_seen``.

    ``daily`` must have at most one row per key and date in the range.
    """
    values_by_date = F.map_from_entries(F.collect_list(F.struct("event_date", measure)))
    return (
        daily.groupBy(*keys)
        .agg(values_by_date.alias("by_day"), F.min("event_date").alias("first_seen"))
        .withColumn("event_date", F.explode(date_range(start, end)))
        .withColumn(measure, null_to_zero(F.try_element_at("by_day", "event_date")))
        .drop("by_day")
    )


def align_periods(tables: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Union the tables and sum their measures by key and period.

    A measure with no values stays null. This acts as a full outer join in a single shuffle.
    """
    unioned = union_by_name(tables).filter("period IS NOT NULL")
    measures = [name for name in unioned.columns if name not in (*keys, "period")]
    return unioned.groupBy(*keys, "period").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def compute_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    *measures: Column,
) -> DataFrame:
    """Aggregate at several named levels in one pass. Dimensions rolled up at a ``level`` are null."""
    dimensions = list(dict.fromkeys(key for level in levels.values() for key in level))
    grouping_sets = [[*keys, *level] for level in levels.values()]
    # ``grouping_id`` has one bit per dimension, set where the dimension is rolled up.
    bitmasks = {key: 1 << index for index, key in enumerate(reversed(dimensions))}
    level_conditions = {
        name: F.grouping_id()
        == sum(mask for key, mask in bitmasks.items() if key not in level)
        for name, level in levels.items()
    }
    grouped = df.groupingSets(grouping_sets, *keys, *dimensions)
    totals = grouped.agg(first_match(level_conditions).alias("level"), *measures)
    return conform_columns(totals, {}, first=[*keys, "level"])
