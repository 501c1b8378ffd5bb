"""DuckDB SQL implementations of the closed-form trend models."""

from closecast.functions.cells_sql import format_period
from closecast.sources.warehouse_sql import (
    AS_OF,
    MONTHLY_FACTS,
    PHARMACY_FACTS,
    all_not_null,
)

LEARN_UNIT_COST_TREND_SQL = f"""
    SELECT subcategory, zone, count(*) AS line_count,
           CASE WHEN count(DISTINCT x) > 1 THEN exp(regr_intercept(y, x)) END AS current_cost,
           CASE WHEN count(DISTINCT x) > 1 THEN exp(30 * regr_slope(y, x)) END AS monthly_factor
    FROM (SELECT subcategory, zone, ln(amount::DOUBLE / qty::DOUBLE) AS y, event_date - {AS_OF} AS x
          FROM ({PHARMACY_FACTS})
          WHERE event_date < {AS_OF} AND qty > 0 AND amount > 0
            AND {all_not_null("subcategory, zone")})
    GROUP BY ALL"""

SMOOTHED_MONTHLY_FORECAST_SQL = f"""
    WITH RECURSIVE months AS (
        SELECT step, {format_period("DATE '2025-06-01' + to_months(step::INTEGER)")} AS period
        FROM (SELECT unnest(range(date_diff('month', DATE '2025-06-01', {AS_OF}))) AS step)),
    sums AS (
        SELECT report, zone, subzone, step, sum(qty)::DOUBLE AS qty
        FROM ({MONTHLY_FACTS}) JOIN months USING (period)
        WHERE report IN ('disability', 'prosthesis') AND {all_not_null("zone, subzone")} GROUP BY ALL),
    fits AS (
        SELECT report, zone, subzone, unnest(range(1, 10)) / 10 AS alpha, 1::BIGINT AS step,
               first_qty AS smoothed, 0::DOUBLE AS squares
        FROM (SELECT report, zone, subzone, sum(if(step = 0, qty, 0)) AS first_qty
              FROM sums GROUP BY ALL)
        UNION ALL
        SELECT report, zone, subzone, alpha, step + 1,
               smoothed + alpha * (coalesce(qty, 0) - smoothed),
               squares + pow(coalesce(qty, 0) - smoothed, 2)
        FROM fits JOIN months USING (step) LEFT JOIN sums USING (report, zone, subzone, step)),
    best AS (
        SELECT *, squares / (step - 1) AS error FROM fits
        WHERE step = (SELECT count(*) FROM months)
        QUALIFY error <= min(error) OVER (PARTITION BY report, zone, subzone) * (1 + 1e-9))
    SELECT report, zone, subzone, min(alpha) AS alpha, arg_min(error, alpha) AS mse,
           arg_min(smoothed, alpha) AS forecast
    FROM best GROUP BY report, zone, subzone"""
