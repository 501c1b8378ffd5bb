"""DuckDB reference queries for the reports on late-arriving and missing data."""

from closecast.functions.cells_sql import format_period, round_half_even
from closecast.sources.warehouse_sql import AS_OF, OUTPATIENT_FACTS, SPECIAL_DAYS, days

_MONTH_START = f"date_trunc('month', {AS_OF})"

_DATED_FACTS = f"""
    SELECT * REPLACE (coalesce(qty, 0) AS qty), {format_period("event_date")} AS event_month,
           greatest(date_diff('month', event_date, loaded_at), 0)::INTEGER AS lag_months
    FROM ({OUTPATIENT_FACTS}) WHERE event_date IS NOT NULL"""

LATE_ARRIVAL_TRIANGLE_SQL = f"""
    SELECT *, (sum(qty) OVER (w ORDER BY lag_months))::BIGINT AS cum_qty,
           cum_qty / nullif(sum(qty) OVER w, 0) AS cum_share
    FROM (SELECT zone, event_month, lag_months, count(*) AS row_count, sum(qty)::BIGINT AS qty
          FROM ({_DATED_FACTS}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY zone, event_month)"""

ESTIMATE_UNREPORTED_VOLUME_SQL = f"""
    WITH facts AS (
        SELECT zone, event_month, date_diff('month', event_date, {AS_OF}) - 1 AS age, lag_months,
               sum(qty) AS qty
        FROM ({_DATED_FACTS})
        WHERE event_date >= DATE '2025-06-01' AND event_date < {_MONTH_START}
          AND loaded_at < {_MONTH_START} AND zone IS NOT NULL
        GROUP BY ALL),
    factors AS (
        SELECT zone, step, coalesce(sum(if(lag_months <= step + 1, qty, 0))
                                    / nullif(sum(if(lag_months <= step, qty, 0)), 0), 1) AS factor
        FROM (SELECT *, unnest(range(age)) AS step FROM facts) GROUP BY ALL),
    months AS (
        SELECT zone, event_month, age, sum(qty)::BIGINT AS reported_qty FROM facts GROUP BY ALL)
    SELECT m.zone, event_month, reported_qty, coalesce(product(factor), 1) AS growth_factor,
           reported_qty * growth_factor AS estimated_qty
    FROM months m LEFT JOIN factors f ON f.zone = m.zone AND step >= age
    GROUP BY m.zone, event_month, reported_qty"""

RESTATEMENT_CHANGES_SQL = f"""
    SELECT event_month, zone, subzone, sum(if(kept, qty, 0))::BIGINT AS stored_qty,
           sum(if(restated, qty, 0))::BIGINT AS restated_qty, sum(qty)::BIGINT AS complete_qty,
           count(*) FILTER (restated) - count(*) FILTER (kept) AS added_rows,
           count(*) - count(*) FILTER (restated) AS missed_rows
    FROM (SELECT *, loaded_at < {_MONTH_START} AS kept,
                 if(event_date < {AS_OF} - INTERVAL 6 MONTH, kept, true) AS restated
          FROM ({_DATED_FACTS}))
    GROUP BY event_month, zone, subzone HAVING added_rows > 0 OR missed_rows > 0"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
    WITH special AS ({SPECIAL_DAYS}),
    sums AS (
        SELECT zone, event_date, sum(qty)::BIGINT AS qty FROM ({_DATED_FACTS}) WHERE zone IS NOT NULL
        GROUP BY ALL),
    examined AS (
        SELECT zone, event_date, coalesce(qty, 0) AS actual
        FROM (SELECT zone, {days("DATE '2025-07-01'", f"{AS_OF} - 1")}
              FROM (SELECT DISTINCT zone FROM sums))
        LEFT JOIN sums USING (zone, event_date) ANTI JOIN special USING (event_date))
    SELECT *, if(actual > 2 * baseline, 'high', 'low') AS direction
    FROM (SELECT e.*, {round_half_even("avg(s.qty)")}::BIGINT AS baseline
          FROM examined e
          JOIN (SELECT * FROM sums ANTI JOIN special USING (event_date)) s
              ON s.zone = e.zone AND isodow(s.event_date) = isodow(e.event_date)
              AND s.event_date BETWEEN e.event_date - 30 AND e.event_date - 1
          GROUP BY ALL)
    WHERE baseline >= 10 AND (actual > 2 * baseline OR actual < baseline / 2)"""
