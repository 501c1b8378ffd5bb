"""Variance-to-target reports in DuckDB SQL."""

from closecast.functions.cells_sql import format_period, number, round_half_even, strip
from closecast.plans.outpatient_sql import (
    MONTHLY_VOLUMES,
    OUTPATIENT_ALLOCATION_SQL,
    OUTPATIENT_VALUATION_SQL,
    OUTPATIENT_VARIANCE_SQL,
)
from closecast.sources.warehouse_sql import (
    DIMENSION_PERIOD_KEYS,
    DIMENSION_KEYS,
    PERIOD,
    all_not_null,
    sheet,
)

PROJECTED_DEVIATION_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, target, projected,
           {round_half_even("(projected / nullif(target, 0) - 1) * 1000000")} / 1000000 AS deviation
    FROM ({OUTPATIENT_ALLOCATION_SQL}) WHERE period <= {PERIOD}"""

VARIANCE_ROLLUP_SQL = f"""
    SELECT period, level,
           CASE WHEN level IN ('category', 'series', 'category_zone') THEN category END AS category,
           CASE WHEN level = 'series' THEN subcategory END AS subcategory,
           CASE WHEN level IN ('zone', 'area', 'category_zone') THEN zone END AS zone,
           CASE WHEN level = 'area' THEN subzone END AS subzone,
           sum(target) AS target, sum(actual)::BIGINT AS actual,
           sum(projected)::BIGINT AS projected, sum(valued_gap) AS valued_gap,
           count(*) FILTER (projected > target) AS keys_over_target
    FROM (SELECT *,
                 unnest(['total', 'category', 'series', 'zone', 'area', 'category_zone']) AS level
          FROM ({OUTPATIENT_VARIANCE_SQL}) WHERE period <= {PERIOD})
    GROUP BY ALL"""

TOP_OVERRUNS_SQL = f"""
    SELECT period, zone,
           row_number() OVER (w ORDER BY {round_half_even("valued_gap * 100")} DESC, category, subcategory,
                                         subzone)::INTEGER AS position,
           category, subcategory, subzone, target, projected, valued_gap,
           valued_gap / sum(valued_gap) OVER w AS overrun_share
    FROM ({OUTPATIENT_VARIANCE_SQL}) WHERE valued_gap > 0
    WINDOW w AS (PARTITION BY period, zone) QUALIFY position <= 10"""

VALUATION_YEAR_TO_DATE_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, sum(actual_value) OVER w AS ytd_actual,
           sum(projected_value) OVER w AS ytd_projected, sum(target_value) OVER w AS ytd_target,
           ytd_projected / nullif(ytd_target, 0) AS budget_used
    FROM ({OUTPATIENT_VALUATION_SQL}) WINDOW w AS (PARTITION BY {DIMENSION_KEYS} ORDER BY period)"""

OVERRUN_STREAKS_SQL = f"""
    WITH overruns AS (
        SELECT *, try_strptime(period, '%Y%m') AS start
        FROM (SELECT {DIMENSION_PERIOD_KEYS}, sum(figure) AS planned FROM {sheet("outpatient")} GROUP BY ALL)
        JOIN ({MONTHLY_VOLUMES}) USING ({DIMENSION_PERIOD_KEYS})
        WHERE {all_not_null(DIMENSION_PERIOD_KEYS)} AND period = {format_period("start")}
          AND period >= '202507' AND period < {PERIOD} AND planned > 0 AND qty > planned),
    marked AS (
        SELECT *, lag(start) OVER (PARTITION BY {DIMENSION_KEYS} ORDER BY period)
                  IS DISTINCT FROM start - INTERVAL 1 MONTH AS opens
        FROM overruns)
    SELECT {DIMENSION_KEYS}, min(period) AS first_period, max(period) AS last_period,
           count(*) AS months, sum(qty)::BIGINT AS actual, sum(planned)::DOUBLE AS target
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY {DIMENSION_KEYS} ORDER BY period) AS streak
          FROM marked)
    GROUP BY {DIMENSION_KEYS}, streak HAVING count(*) >= 3"""

ALL_LINES_SCORECARD_SQL = f"""
    WITH facts(line, measure, label, value) AS (
        SELECT 'outpatient', 'qty', period, qty FROM outpatient_auths
        UNION ALL SELECT 'pharmacy', 'qty', period, {number("qty")} FROM pharmacy_auths
        UNION ALL SELECT 'pharmacy', 'amount', period, {number("amount")} FROM pharmacy_auths
        UNION ALL SELECT 'supply', 'amount', period, {number("amount")} FROM supply_auths
        UNION ALL SELECT report, 'qty', period, {number("qty")} FROM monthly_auths
                  WHERE report = 'disability'
        UNION ALL SELECT report, 'amount', period, {number("amount")} FROM monthly_auths
                  WHERE report = 'prosthesis'
        UNION ALL SELECT 'inpatient', 'days', period::VARCHAR, stay_days FROM inpatient_cases
                  WHERE report = 'stay'
        UNION ALL SELECT 'inpatient', 'amount', period::VARCHAR, valued_amount FROM inpatient_cases
                  WHERE report = 'surgery'),
    plans(line, measure, label, value) AS (
        SELECT 'outpatient', 'qty', period, figure FROM {sheet("outpatient")}
        UNION ALL SELECT 'pharmacy', 'qty', period, figure FROM {sheet("pharmacy_qty")}
        UNION ALL SELECT 'pharmacy', 'amount', period, figure
                  FROM {sheet("pharmacy_spend", comma=True)}
        UNION ALL SELECT 'supply', 'amount', period, figure
                  FROM {sheet("supply", "company_plans", comma=True)}
        UNION ALL SELECT 'inpatient', 'days', period, figure
                  FROM {sheet("stay_days", "company_plans")}
        UNION ALL SELECT 'inpatient', 'amount', period, figure
                  FROM {sheet("surgery_budget", "company_plans")})
    SELECT *, actual / nullif(target, 0) AS attainment
    FROM (SELECT line, measure, {strip("label")} AS period,
                 coalesce(sum(value), 0)::DOUBLE AS actual
          FROM facts GROUP BY ALL)
    FULL JOIN (SELECT line, measure, {strip("label")} AS period, sum(value)::DOUBLE AS target
               FROM plans GROUP BY ALL) USING (line, measure, period)
    WHERE period IS NOT NULL"""
