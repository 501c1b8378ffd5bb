"""The pharmacy backtest in DuckDB SQL."""

from closecast.domain import FIRST_PLAN_PERIOD
from closecast.functions.cells_sql import format_period, round_half_even
from closecast.functions.periods import period_start_date
from closecast.sources.warehouse_sql import (
    AS_OF,
    PHARMACY_FACTS,
    SPECIAL_DAYS,
    days,
    adjust_for_special_days,
)

_RUN_DATES = days(
    f"DATE '{period_start_date(FIRST_PLAN_PERIOD)}'",
    f"last_day({AS_OF} - INTERVAL 1 MONTH)",
)

PHARMACY_FORECAST_BACKTEST_SQL = f"""
    WITH facts AS (SELECT * FROM ({PHARMACY_FACTS}) WHERE subcategory = 'pharmacy'),
    special AS ({SPECIAL_DAYS}),
    runs AS (SELECT event_date AS run_date, {format_period("event_date")} AS period
             FROM (SELECT {_RUN_DATES})),
    seen AS (
        SELECT run_date, event_date, qty, amount, f.period = r.period AS booked
        FROM runs r JOIN facts f ON event_date < run_date AND loaded_at < run_date),
    costs AS (
        SELECT run_date, sum(amount)::DOUBLE AS amount,
               CASE WHEN sum(qty) > 0 THEN avg(amount::DOUBLE / nullif(qty, 0)::DOUBLE) END AS cost
        FROM (SELECT run_date, sum(qty) AS qty, sum(amount) AS amount FROM seen WHERE booked
              GROUP BY run_date, event_date)
        GROUP BY run_date),
    lookback AS (
        SELECT run_date, event_date, sum(qty) AS qty FROM seen WHERE event_date >= run_date - 30
        GROUP BY ALL),
    baselines AS (
        SELECT run_date, isodow(event_date) AS weekday,
               {round_half_even("sum(qty)::DOUBLE / count(*)")} AS mean
        FROM lookback ANTI JOIN special USING (event_date) GROUP BY ALL),
    ahead AS (
        SELECT run_date, {days("run_date", "last_day(run_date)")}
        FROM (SELECT DISTINCT run_date FROM lookback
              WHERE last_day(event_date) = last_day(run_date))),
    forecasts AS (
        SELECT run_date, sum({adjust_for_special_days("coalesce(mean, 0)")}) AS to_come
        FROM (SELECT *, isodow(event_date) AS weekday FROM ahead)
        LEFT JOIN baselines USING (run_date, weekday) LEFT JOIN special USING (event_date)
        GROUP BY run_date),
    figures AS (
        SELECT run_date, period, coalesce(amount, 0) AS amount, coalesce(cost, 0) AS unit_cost,
               greatest(coalesce(to_come, 0), 0)::BIGINT AS remaining,
               coalesce(closed, 0)::DOUBLE AS final_amount
        FROM runs LEFT JOIN costs USING (run_date) LEFT JOIN forecasts USING (run_date)
        LEFT JOIN (SELECT period, sum(amount) AS closed FROM facts GROUP BY period) USING (period))
    SELECT run_date, period, amount, unit_cost, remaining,
           unit_cost * remaining + amount AS projected_amount, final_amount,
           (projected_amount - final_amount) / nullif(final_amount, 0) AS error_ratio
    FROM figures"""
