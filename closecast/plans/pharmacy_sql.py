"""The pharmacy reports in DuckDB SQL."""

from closecast.functions.cells_sql import round_to_cents, round_half_even
from closecast.sources.warehouse_sql import (
    AS_OF,
    DIMENSION_PERIOD_KEYS,
    PERIOD,
    PHARMACY_FACTS,
    SPECIAL_DAYS,
    days,
    all_not_null,
    adjust_for_special_days,
    sheet,
)

_FACTS_BEFORE_RUN_DATE = f"""
    SELECT * FROM ({PHARMACY_FACTS}) WHERE subcategory = 'pharmacy' AND event_date < {AS_OF}"""

_MONTHLY_TOTALS = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, sum(qty) AS qty, sum(amount) AS amount FROM ({PHARMACY_FACTS})
    GROUP BY ALL"""

SPEND_TARGETS = sheet("pharmacy_spend", comma=True)

PHARMACY_DAILY_SQL = f"""
    WITH special AS ({SPECIAL_DAYS}),
    sums AS (SELECT event_date, sum(qty) AS qty FROM ({_FACTS_BEFORE_RUN_DATE}) GROUP BY ALL),
    lookback AS (SELECT * FROM sums WHERE event_date >= {AS_OF} - 30),
    baselines AS (
        SELECT isodow(event_date) AS weekday, {round_half_even("sum(qty)::DOUBLE / count(*)")} AS mean
        FROM lookback ANTI JOIN special USING (event_date) GROUP BY ALL),
    spine AS (
        SELECT {days("date_trunc('month', latest)", "last_day(latest)")}
        FROM (SELECT max(event_date) AS latest FROM lookback)),
    filled AS (
        SELECT event_date, coalesce(trunc(qty), 0)::BIGINT AS actual,
               {adjust_for_special_days("coalesce(mean, 0)")} AS forecast, event_date < {AS_OF} AS past
        FROM spine LEFT JOIN sums USING (event_date) LEFT JOIN special USING (event_date)
        LEFT JOIN baselines ON weekday = isodow(event_date))
    SELECT event_date, 'pharmacy' AS category, 'pharmacy' AS subcategory, actual, forecast,
           (CASE WHEN past THEN sum(actual) OVER w ELSE 0 END)::BIGINT AS cum_actual,
           (CASE WHEN past THEN 0
                 ELSE sum(actual) OVER () + sum(forecast) FILTER (NOT past) OVER w
            END)::BIGINT AS cum_projected,
           (SELECT coalesce(trunc(sum(figure)), 0)::BIGINT FROM {sheet("pharmacy_qty")}
            WHERE subcategory = 'pharmacy' AND period = {PERIOD}) AS target
    FROM filled WINDOW w AS (ORDER BY event_date)"""

PHARMACY_VOLUME_SQL = f"""
    WITH shares AS (
        SELECT zone, subzone,
               CASE WHEN sum(sum(qty)) OVER () > 0
                    THEN sum(qty)::DOUBLE / (sum(sum(qty)) OVER ())::DOUBLE END AS share
        FROM ({_FACTS_BEFORE_RUN_DATE}) WHERE {all_not_null("zone, subzone")} GROUP BY zone, subzone),
    closing AS (SELECT arg_max(cum_projected, event_date) AS month_end FROM ({PHARMACY_DAILY_SQL}))
    SELECT row_no, {DIMENSION_PERIOD_KEYS}, figure::DOUBLE AS target,
           coalesce(trunc(qty), 0)::BIGINT AS actual,
           CASE WHEN subcategory IS DISTINCT FROM 'pharmacy' THEN 0
                WHEN period IS DISTINCT FROM {PERIOD} THEN actual
                WHEN day({AS_OF}) <= 10 THEN 0
                ELSE coalesce({round_half_even("(SELECT month_end FROM closing) * share")}, 0)::BIGINT
           END AS projected
    FROM {sheet("pharmacy_qty")}
    LEFT JOIN ({_MONTHLY_TOTALS}) USING ({DIMENSION_PERIOD_KEYS}) LEFT JOIN shares USING (zone, subzone)"""

PHARMACY_SPEND_OUTLOOK_SQL = f"""
    WITH sums AS (
        SELECT sum(qty) AS qty, sum(amount) AS amount FROM ({_FACTS_BEFORE_RUN_DATE})
        WHERE period = {PERIOD} GROUP BY event_date),
    figures AS (
        SELECT coalesce(sum(amount), 0) AS spent,
               CASE WHEN sum(qty) > 0 THEN avg(amount::DOUBLE / nullif(qty, 0)::DOUBLE) ELSE 0
               END AS unit_cost,
               (SELECT greatest(coalesce(arg_max(cum_projected, event_date), 0)
                                - coalesce(max(cum_actual) FILTER (event_date = {AS_OF} - 1), 0), 0)
                FROM ({PHARMACY_DAILY_SQL})) AS remaining,
               (SELECT coalesce(sum(figure), 0) FROM {SPEND_TARGETS}
                WHERE subcategory = 'pharmacy' AND period = {PERIOD}) AS planned
        FROM sums)
    SELECT {AS_OF} AS event_date, {round_to_cents("spent")}::DOUBLE AS amount,
           {round_half_even("(unit_cost * remaining + spent::DOUBLE) * 100")} / 100 AS projected_amount,
           {round_to_cents("planned")}::DOUBLE AS target_amount
    FROM figures"""

PHARMACY_AMOUNT_SQL = f"""
    SELECT row_no, {DIMENSION_PERIOD_KEYS}, figure::DOUBLE AS target_amount,
           coalesce(m.amount, 0)::DOUBLE AS amount,
           CASE WHEN period < {PERIOD} THEN coalesce(m.amount, 0)::DOUBLE
                WHEN period = {PERIOD} AND subcategory = 'pharmacy'
                THEN (SELECT projected_amount FROM ({PHARMACY_SPEND_OUTLOOK_SQL}))
                ELSE 0 END AS projected_amount
    FROM {SPEND_TARGETS} LEFT JOIN ({_MONTHLY_TOTALS}) m USING ({DIMENSION_PERIOD_KEYS})"""

PHARMACY_UNIT_COSTS_SQL = f"""
    SELECT subcategory, zone, subzone, period, count(*) FILTER (qty <> 0) AS priced_days,
           CASE WHEN sum(qty) > 0 THEN avg(amount::DOUBLE / nullif(qty, 0)::DOUBLE) ELSE 0
           END AS mean_daily_cost,
           CASE WHEN sum(qty) > 0 THEN sum(amount)::DOUBLE / sum(qty)::DOUBLE ELSE 0
           END AS weighted_cost
    FROM (SELECT subcategory, zone, subzone, period, event_date, sum(qty) AS qty,
                 sum(amount) AS amount
          FROM ({PHARMACY_FACTS}) GROUP BY ALL)
    WHERE {all_not_null("subcategory, zone, subzone, period, event_date")} GROUP BY ALL"""

PHARMACY_PRICE_VOLUME_SPLIT_SQL = f"""
    WITH figures AS (
        SELECT {DIMENSION_PERIOD_KEYS}, target_qty, target_amount, coalesce(qty, 0)::DOUBLE AS qty,
               coalesce(amount, 0)::DOUBLE AS amount
        FROM (SELECT {DIMENSION_PERIOD_KEYS}, sum(figure)::DOUBLE AS target_qty
              FROM {sheet("pharmacy_qty")} GROUP BY ALL)
        JOIN (SELECT {DIMENSION_PERIOD_KEYS}, sum(figure)::DOUBLE AS target_amount
              FROM {SPEND_TARGETS} GROUP BY ALL) USING ({DIMENSION_PERIOD_KEYS})
        LEFT JOIN ({_MONTHLY_TOTALS}) USING ({DIMENSION_PERIOD_KEYS})
        WHERE period < {PERIOD})
    SELECT *, (qty - target_qty) * (target_amount / nullif(target_qty, 0)) AS volume_effect,
           amount - qty * (target_amount / nullif(target_qty, 0)) AS price_effect
    FROM figures"""
