"""Alternative outpatient projections, forecast backtesting and projection drift in DuckDB SQL."""

from closecast.plans.outpatient_sql import (
    AREA_SHARES,
    MAPPED_FACTS,
    MONTH_END_PROJECTIONS,
    OUTPATIENT_ALLOCATION_SQL,
)
from closecast.sources.warehouse_sql import (
    AS_OF,
    DIMENSION_KEYS,
    PERIOD,
    SPECIAL_DAYS,
    days,
    all_not_null,
    adjust_for_special_days,
    with_run_date,
    with_table_filter,
    sheet,
)

ALLOCATION_WITHOUT_LOSS_SQL = f"""
    WITH members AS (
        SELECT {DIMENSION_KEYS}, greatest(coalesce(history, 0), 0) AS weight,
               coalesce(month_end, 0)::HUGEINT AS whole
        FROM (SELECT DISTINCT {DIMENSION_KEYS} FROM {sheet("outpatient")}
              WHERE period = {PERIOD} AND {all_not_null(DIMENSION_KEYS)})
        LEFT JOIN ({AREA_SHARES}) USING ({DIMENSION_KEYS}) LEFT JOIN ({MONTH_END_PROJECTIONS}) USING (subcategory)),
    quotas AS (
        SELECT *, (whole * weight % weights + weights) % weights AS remainder,
               (whole * weight - remainder) // weights AS units
        FROM (SELECT *, nullif(sum(weight) OVER (PARTITION BY subcategory), 0) AS weights
              FROM members))
    SELECT {DIMENSION_KEYS}, weight,
           coalesce(units + (row_number() OVER (w ORDER BY remainder DESC, category, zone, subzone)
                             <= whole - sum(units) OVER w)::INTEGER, 0)::BIGINT AS allocated
    FROM quotas WINDOW w AS (PARTITION BY subcategory)"""

SUBZONE_DAILY_FORECAST_SQL = f"""
    WITH special AS ({SPECIAL_DAYS}),
    sums AS (
        SELECT event_date, {DIMENSION_KEYS}, sum(qty)::BIGINT AS qty FROM ({MAPPED_FACTS})
        WHERE event_date BETWEEN {AS_OF} - 30 AND {AS_OF} - 1 AND {all_not_null(DIMENSION_KEYS)}
        GROUP BY ALL),
    weekday_sums AS (
        SELECT {DIMENSION_KEYS}, isodow(event_date) AS weekday, sum(qty)::DOUBLE AS weekday_qty
        FROM sums ANTI JOIN special USING (event_date) GROUP BY ALL),
    weekday_counts AS (
        SELECT isodow(event_date) AS weekday, count(*) AS dates
        FROM (SELECT {days(f"{AS_OF} - 30", f"{AS_OF} - 1")}) ANTI JOIN special USING (event_date)
        GROUP BY ALL),
    spine AS (
        SELECT *, {days(f"date_trunc('month', {AS_OF})", f"last_day({AS_OF})")}
        FROM (SELECT DISTINCT {DIMENSION_KEYS} FROM sums))
    SELECT event_date, {DIMENSION_KEYS}, coalesce(qty, 0) AS actual,
           coalesce(weekday_qty / dates, 0) * if(holiday, 0.10, 1)::DOUBLE
               * if(non_working, 0.50, 1)::DOUBLE * if(tourist, 0.25, 1)::DOUBLE AS forecast,
           sum(if(event_date < {AS_OF}, actual, forecast))
               OVER (PARTITION BY {DIMENSION_KEYS} ORDER BY event_date) AS cum_projected
    FROM (SELECT *, isodow(event_date) AS weekday FROM spine)
    LEFT JOIN sums USING (event_date, {DIMENSION_KEYS})
    LEFT JOIN weekday_sums USING ({DIMENSION_KEYS}, weekday)
    LEFT JOIN weekday_counts USING (weekday) LEFT JOIN special USING (event_date)"""

FORECAST_BACKTEST_SQL = f"""
    WITH special AS ({SPECIAL_DAYS}),
    facts AS (
        SELECT event_date, loaded_at::DATE AS load_day, category, subcategory, sum(qty) AS qty
        FROM ({MAPPED_FACTS}) WHERE {all_not_null("event_date, category, subcategory")} GROUP BY ALL),
    runs(run_date) AS (
        SELECT {days("DATE '2025-07-01'", f"date_trunc('month', {AS_OF})::DATE - 1")}),
    seen AS (
        SELECT run_date, category, subcategory, event_date, sum(qty) AS qty
        FROM runs JOIN facts ON event_date BETWEEN run_date - 30 AND run_date - 1
        WHERE load_day < run_date GROUP BY ALL),
    baselines AS (
        SELECT run_date, category, subcategory, isodow(event_date) AS weekday,
               round_even(avg(qty), 0) AS mean
        FROM seen ANTI JOIN special USING (event_date) GROUP BY ALL),
    ahead AS (
        SELECT *, {days("run_date", "last_day(run_date)")}
        FROM (SELECT run_date, category, subcategory, date_trunc('month', run_date) AS start,
                     sum(if(event_date >= date_trunc('month', run_date), qty, 0)) AS so_far
              FROM seen GROUP BY ALL)),
    closes AS (
        SELECT category, subcategory, date_trunc('month', event_date) AS start, sum(qty) AS closed
        FROM facts GROUP BY ALL)
    SELECT run_date, category, subcategory,
           (so_far + sum({adjust_for_special_days("coalesce(mean, 0)")}))::BIGINT AS projected,
           coalesce(closed, 0)::BIGINT AS final_qty,
           (projected - final_qty) / nullif(final_qty, 0) AS error_ratio
    FROM (SELECT *, isodow(event_date) AS weekday FROM ahead)
    LEFT JOIN baselines USING (run_date, category, subcategory, weekday)
    LEFT JOIN special USING (event_date) LEFT JOIN closes USING (category, subcategory, start)
    GROUP BY run_date, category, subcategory, so_far, closed"""


def _build_replay_sql(day: str) -> str:
    load_filter = f"loaded_at < DATE '{day}'"
    return f"""
        SELECT DATE '{day}' AS load_date, {DIMENSION_KEYS}, actual, projected
        FROM ({with_table_filter(with_run_date(OUTPATIENT_ALLOCATION_SQL, day), "outpatient_auths", load_filter)})
        WHERE period = {with_run_date(PERIOD, day)}"""


_REPLAYS = " UNION ALL ".join(
    map(_build_replay_sql, ["2026-10-10", "2026-10-11", "2026-10-21"])
)

PROJECTION_DRIFT_SQL = f"""
    SELECT *, actual - lag(actual) OVER w AS actual_change,
           projected - lag(projected) OVER w AS projected_change
    FROM ({_REPLAYS}) WINDOW w AS (PARTITION BY {DIMENSION_KEYS} ORDER BY load_date)"""
