"""Supply reports in DuckDB SQL."""

from closecast.functions.cells_sql import parse_iso_date, number, strip
from closecast.sources.warehouse_sql import (
    AS_OF,
    PERIOD,
    SPECIAL_DAYS,
    SUPPLY_FACTS,
    days,
    all_not_null,
    sheet,
)

CLASSIFIED_ORDERS = f"""
    SELECT *, CASE WHEN supply_kind = 'special medicines' THEN 'drugstore'
                   WHEN creditor_id IN (SELECT {strip("code")} FROM code_maps
                                        WHERE sheet = 'food_creditor') THEN 'food'
                   ELSE 'other' END AS supply_class
    FROM ({SUPPLY_FACTS})"""

_TARGETS = f"""
    SELECT row_no, {strip("supply_class")} AS supply_class, {strip("origin")} AS origin,
           {strip("period")} AS period, figure
    FROM {sheet("supply", "company_plans", comma=True)}"""

# CTEs for daily totals, the month's date spine, business days and each origin's run rate.
RUN_RATE_CTES = f"""
    sums AS (
        SELECT event_date, origin, sum(amount) AS amount, sum(qty) AS qty FROM ({SUPPLY_FACTS})
        WHERE period = {PERIOD} AND supply_kind = 'special medicines'
          AND {all_not_null("event_date, origin")}
        GROUP BY ALL),
    spine AS (
        SELECT {days("date_trunc('month', earliest)", "last_day(earliest)")}
        FROM (SELECT coalesce(min(event_date), {AS_OF}) AS earliest FROM sums)),
    business AS (
        SELECT event_date, row_number() OVER (ORDER BY event_date) AS ordinal
        FROM spine ANTI JOIN ({SPECIAL_DAYS}) USING (event_date) WHERE isodow(event_date) <= 5),
    rates AS (
        SELECT *, coalesce(spent / nullif(elapsed, 0), 0) AS run_rate
        FROM (SELECT origin, sum(amount)::DOUBLE AS spent,
                     (SELECT coalesce(max(ordinal), 0)::INTEGER
                      FROM business SEMI JOIN sums USING (event_date)) AS elapsed
              FROM sums GROUP BY origin))"""

SUPPLY_DAILY_SQL = f"""
    WITH {RUN_RATE_CTES},
    filled AS (
        SELECT * FROM sums SEMI JOIN spine USING (event_date)
        UNION ALL
        SELECT event_date, unnest(['outpatient', 'inpatient']), 0, 0
        FROM spine ANTI JOIN sums USING (event_date)),
    forecasts AS (
        SELECT event_date, origin, amount, qty,
               CASE WHEN origin IN ('outpatient', 'inpatient') AND event_date >= {AS_OF}
                    THEN coalesce(run_rate, 0) ELSE 0 END AS forecast,
               CASE WHEN ordinal IS NULL THEN 0 ELSE forecast END AS counted
        FROM filled LEFT JOIN rates USING (origin) LEFT JOIN business USING (event_date)),
    targets AS (
        SELECT origin, arg_min(figure, row_no)::DOUBLE AS target_amount FROM ({_TARGETS})
        WHERE period = {PERIOD} GROUP BY origin)
    SELECT event_date, origin, f.amount::DOUBLE AS amount, qty::DOUBLE AS qty, forecast,
           CASE WHEN event_date < {AS_OF} THEN (sum(f.amount) OVER w)::DOUBLE END AS cum_actual,
           CASE WHEN event_date >= {AS_OF}
                THEN (sum(f.amount) OVER w)::DOUBLE + sum(counted) OVER w END AS cum_projected,
           target_amount,
           (sum(f.amount) OVER o)::DOUBLE + sum(counted) OVER o AS projected_amount
    FROM forecasts f LEFT JOIN targets USING (origin)
    WINDOW o AS (PARTITION BY origin), w AS (PARTITION BY origin ORDER BY event_date)"""

SUPPLY_GENERAL_SQL = f"""
    SELECT row_no, 'supply' AS category, supply_class, origin, period,
           figure::DOUBLE AS target_amount, coalesce(spent, 0) AS amount,
           coalesce(packs, 0) AS qty,
           CASE WHEN period = {PERIOD} THEN month_end ELSE coalesce(spent, 0)
           END AS projected_amount
    FROM ({_TARGETS})
    LEFT JOIN (SELECT supply_class, origin, period, sum(amount)::DOUBLE AS spent,
                      sum(qty)::DOUBLE AS packs
               FROM ({CLASSIFIED_ORDERS}) GROUP BY ALL) USING (supply_class, origin, period)
    LEFT JOIN (SELECT DISTINCT origin, projected_amount AS month_end FROM ({SUPPLY_DAILY_SQL}))
        USING (origin)"""

_CREDIT_NOTES = f"""
    SELECT {strip("period")} AS period, {parse_iso_date()} AS event_date, creditor_id, creditor_desc,
           document_no, {number("credit_amount")} AS credit_amount
    FROM credit_notes"""

SUPPLY_CREDIT_NOTES_SQL = f"""
    SELECT * REPLACE (credit_amount::DOUBLE AS credit_amount) FROM ({_CREDIT_NOTES})"""

SUPPLY_DRUGSTORE_SQL = f"""
    SELECT spend.*, coalesce(credited, 0) AS credit_amount, coalesce(planned, 0) AS credit_target
    FROM (SELECT period, sum(qty) AS qty, sum(amount) AS amount,
                 coalesce(sum(projected_amount), 0) AS projected_amount,
                 sum(target_amount) AS target_amount
          FROM ({SUPPLY_GENERAL_SQL})
          WHERE supply_class = 'drugstore' AND period IS NOT NULL GROUP BY period) spend
    LEFT JOIN (SELECT period, sum(credit_amount)::DOUBLE AS credited FROM ({_CREDIT_NOTES})
               GROUP BY period) USING (period)
    LEFT JOIN (SELECT {strip("period")} AS period, figure::DOUBLE AS planned
               FROM {sheet("credit", "company_plans", comma=True)}) USING (period)"""

CREDITOR_NET_SPEND_SQL = f"""
    WITH entries AS (
        SELECT creditor_id, period, supply_class, amount FROM ({CLASSIFIED_ORDERS})
        UNION ALL
        SELECT {strip("creditor_id")}, period, 'credit', -credit_amount FROM ({_CREDIT_NOTES}))
    SELECT creditor_id, period,
           coalesce(sum(amount) FILTER (supply_class = 'drugstore'), 0)::DOUBLE AS drugstore_amount,
           coalesce(sum(amount) FILTER (supply_class = 'food'), 0)::DOUBLE AS food_amount,
           coalesce(sum(amount) FILTER (supply_class = 'other'), 0)::DOUBLE AS other_amount,
           coalesce(-sum(amount) FILTER (supply_class = 'credit'), 0)::DOUBLE AS credit_amount,
           sum(amount)::DOUBLE AS net_amount,
           (sum(sum(amount)) OVER (PARTITION BY creditor_id ORDER BY period))::DOUBLE
               AS cum_net_amount
    FROM entries WHERE {all_not_null("creditor_id, period")} GROUP BY creditor_id, period"""
