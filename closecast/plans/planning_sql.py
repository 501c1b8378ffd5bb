"""The planning tables in DuckDB SQL."""

from closecast.functions.cells_sql import format_period
from closecast.plans.outpatient_sql import MAPPED_FACTS, MONTHLY_VOLUMES
from closecast.sources.warehouse_sql import (
    AS_OF,
    DIMENSION_PERIOD_KEYS,
    DIMENSION_KEYS,
    SPECIAL_DAYS,
    days,
    unpivot_plan_grid,
    all_not_null,
    sheet,
)

_STOCK = f"""
    SELECT zone, subzone, period, sum(figure)::DOUBLE / count(*) AS stock
    FROM {sheet("stock", default="NULL")}
    WHERE {all_not_null("zone, subzone, period, figure")} GROUP BY ALL"""

_BUDGET = f"""
    SELECT row_no, {DIMENSION_PERIOD_KEYS}, stock, figure::DOUBLE * stock AS budget_qty
    FROM {unpivot_plan_grid("usage_rate", default="NULL", comma=True)}
    LEFT JOIN ({_STOCK}) USING (zone, subzone, period)"""

BUDGET_VOLUME_SQL = f"SELECT * EXCLUDE (stock) FROM ({_BUDGET})"

PIVOT_STOCK_SQL = f"""
    PIVOT (SELECT zone, subzone, 'p' || period AS label, stock
           FROM (SELECT DISTINCT zone, subzone FROM ({_STOCK}))
           CROSS JOIN (SELECT DISTINCT period FROM {unpivot_plan_grid("unit_price")})
           LEFT JOIN ({_STOCK}) USING (zone, subzone, period))
    ON label USING max(stock) GROUP BY zone, subzone"""

EXPAND_PERIODS_SQL = f"""
    WITH months AS (
        SELECT list({format_period("event_date")}) AS periods
        FROM (SELECT {days(AS_OF, f"make_date(year({AS_OF}) + 1, 12, 31)")})
        WHERE day(event_date) = 1)
    SELECT *, unnest((SELECT periods FROM months)) AS period
    FROM (SELECT DISTINCT {DIMENSION_KEYS} FROM ({MAPPED_FACTS}) WHERE {all_not_null(DIMENSION_KEYS)})"""

OBSERVED_USAGE_RATE_SQL = f"""
    SELECT {DIMENSION_KEYS}, count(*) AS months, sum(stock) AS member_months,
           coalesce(sum(qty), 0)::BIGINT AS actual,
           actual / nullif(member_months, 0) AS observed_rate,
           sum(budget_qty) / nullif(member_months, 0) AS planned_rate
    FROM (SELECT * FROM ({_BUDGET}) QUALIFY row_no = max(row_no) OVER (PARTITION BY {DIMENSION_KEYS}))
    LEFT JOIN ({MONTHLY_VOLUMES}) USING ({DIMENSION_PERIOD_KEYS})
    WHERE period <= {format_period(f"{AS_OF} - INTERVAL 5 MONTH")}
      AND {all_not_null(f"{DIMENSION_KEYS}, budget_qty")}
    GROUP BY {DIMENSION_KEYS}"""

BUSINESS_CALENDAR_SQL = f"""
    WITH flagged AS (
        SELECT *, isodow(event_date) <= 5 AND holiday IS NULL AS business
        FROM (SELECT {days("DATE '2025-06-01'", "DATE '2027-03-31'")})
        LEFT JOIN ({SPECIAL_DAYS}) USING (event_date))
    SELECT event_date, (isodow(event_date) - 1)::INTEGER AS weekday,
           {format_period("event_date")} AS period,
           {format_period("event_date - INTERVAL 1 MONTH")} AS previous_period,
           {format_period("event_date - INTERVAL 5 MONTH")} AS closed_period,
           holiday IS TRUE AS holiday, non_working IS TRUE AS non_working,
           tourist IS TRUE AS tourist,
           CASE WHEN business THEN count(*) FILTER (business) OVER w END::INTEGER AS business_day,
           (count(*) FILTER (business) OVER m)::INTEGER AS business_days,
           (count(*) FILTER (business) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
               ::INTEGER AS business_days_left
    FROM flagged
    WINDOW m AS (PARTITION BY date_trunc('month', event_date)), w AS (m ORDER BY event_date)"""
