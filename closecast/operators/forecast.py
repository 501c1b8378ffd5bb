"""Monthly forecasts based on the recent mean of each weekday.

The operators take ``daily``: one row per key and ``event_date`` with a summed ``qty``. Its size
depends on the number of keys and dates, not on the number of fact rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import days_of_month
from closecast.functions.numbers import null_to_zero, round_to_integer
from closecast.functions.windows import running, whole
from closecast.operators.calendar import DAY_FACTORS, with_day_flags
from closecast.operators.filters import LOOKBACK_DAYS, lookback_start


def weekday_baselines(qty_col: str) -> Column:
    """Aggregate ``qty_col`` into an array of rounded means per ``weekday``, starting on Monday.

    Null quantities and missing dates are ignored. A weekday with no samples defaults to 0.
    """
    samples = (f"if(weekday = {weekday}, {qty_col}, NULL)" for weekday in range(7))
    means = (
        f"try_divide(double(sum({sample})), count({sample}))" for sample in samples
    )
    baselines = ", ".join(f"coalesce(bigint(rint({mean})), 0)" for mean in means)
    return F.expr(f"array({baselines})")


def build_recent_history(
    daily: DataFrame,
    special_days: DataFrame,
    keys: Sequence[str],
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute ``qty_by_day`` and ``baselines`` for each key with data since the lookback start.

    The baselines exclude special days and the run date, whose data is incomplete.
    """
    event_date = F.col("event_date")
    since = lookback_start(as_of, lookback_days)
    typical_qty = F.when(
        ~F.col("special") & (event_date >= since) & (event_date < as_of), F.col("qty")
    )
    return (
        with_day_flags(daily, special_days)
        .withColumn("typical_qty", typical_qty)
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(event_date, qty))) AS qty_by_day"
            ),
            F.max(event_date).alias("last_seen"),
            weekday_baselines("typical_qty").alias("baselines"),
        )
        .filter(F.col("last_seen") >= since)
    )


def latest_day(daily: DataFrame) -> Column:
    """Return the latest ``event_date`` across all keys as a scalar subquery.

    Taking the max of a struct prevents column pruning in the subquery. Spark can then reuse the
    shuffle exchange of the other consumers of ``daily`` and scan the facts only once.
    """
    return daily.selectExpr("max(struct(event_date, qty)).event_date").scalar()


def expand_to_month_days(history: DataFrame, day_in_month: Column) -> DataFrame:
    """Explode to one row per key and day of a month, truncating ``qty_by_day`` to ``actual``."""
    days = history.withColumn("month", day_in_month).select(
        F.explode(days_of_month("month")).alias("event_date"), *history.columns
    )
    return days.selectExpr("*", "coalesce(bigint(qty_by_day[event_date]), 0) AS actual")


def scale_for_special_days(
    baseline: Column,
    whole_units: bool = True,
    factors: Mapping[str, float] = DAY_FACTORS,
) -> Column:
    """Scale the baseline by each active day flag's factor, rounding each time if ``whole_units``."""
    for flag_col, factor in factors.items():
        baseline = baseline * F.when(F.col(flag_col), factor).otherwise(1.0)
        if whole_units:
            baseline = round_to_integer(baseline)
    return baseline


def forecast_by_weekday(
    daily: DataFrame,
    special_days: DataFrame,
    keys: Sequence[str],
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    factors: Mapping[str, float] = DAY_FACTORS,
) -> DataFrame:
    """Return the month's daily ``actual`` and ``forecast``, or no rows if the lookback is empty."""
    history = build_recent_history(daily, special_days, keys, as_of, lookback_days)
    days = with_day_flags(
        expand_to_month_days(history, latest_day(daily)), special_days
    )
    forecast = scale_for_special_days(F.expr("baselines[weekday]"), factors=factors)
    return days.select("event_date", *keys, "actual", forecast.alias("forecast"))


def splice_at_run_date(days: DataFrame, keys: Sequence[str], as_of: date) -> DataFrame:
    """Add running totals that use actuals before the run date and forecasts from then on."""
    running_window = running(keys, "event_date")
    expected = F.when(F.col("event_date") < as_of, F.col("actual")).otherwise(
        F.col("forecast")
    )
    return split_at_run_date(
        days,
        F.sum("actual").over(running_window),
        F.sum(expected).over(running_window),
        as_of,
    )


def splice_after_last_actual(
    days: DataFrame, keys: Sequence[str], order_by: Sequence[str], as_of: date
) -> DataFrame:
    """Add running totals that use forecasts only after the last row with a positive actual.

    This fills the gap when a feed lags by a few days. A partially loaded day is used as is.
    """
    running_window = running(keys, *order_by)
    running_totals = F.struct(
        F.count("*").over(running_window).alias("position"),
        F.sum("actual").over(running_window).alias("actual"),
        F.sum("forecast").over(running_window).alias("forecast"),
    )
    with_last_actual = days.withColumn("here", running_totals).withColumn(
        "anchor",
        F.max(F.when(F.col("actual") > 0, F.col("here"))).over(whole(running_window)),
    )
    projected = F.expr("""
        CASE WHEN actual > 0 THEN here.actual
             WHEN anchor IS NULL THEN here.forecast
             WHEN here.position < anchor.position THEN anchor.actual
             ELSE anchor.actual + here.forecast - anchor.forecast END""")
    result = split_at_run_date(with_last_actual, F.col("here.actual"), projected, as_of)
    return result.drop("here", "anchor")


def split_at_run_date(
    days: DataFrame,
    actual: Column,
    projected: Column,
    as_of: date,
    blank: int | None = 0,
) -> DataFrame:
    """Set ``cum_actual`` before the run date and ``cum_projected`` from then on, else ``blank``."""
    is_past = F.col("event_date") < as_of
    return days.withColumns(
        {
            "cum_actual": F.when(is_past, actual).otherwise(blank),
            "cum_projected": F.when(is_past, blank).otherwise(projected),
        }
    )


def month_end(
    days: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last ``cum_projected`` per key as ``month_end``, or one row if there are no keys."""
    last_projected = F.max_by("cum_projected", F.struct(*order_by))
    return days.groupBy(*keys).agg(null_to_zero(last_projected).alias("month_end"))
