"""Intermediate report calculations in DuckDB SQL."""

from closecast.functions.cells_sql import format_period, number, round_half_even, strip
from closecast.plans.monthly_sql import PROSTHESIS_SUMS
from closecast.plans.outpatient_sql import (
    AREA_SHARES,
    MONTH_END_PROJECTIONS,
    MONTHLY_VOLUMES,
    EFFECTIVE_RATES,
    RECENT_DAYS,
)
from closecast.plans.pharmacy_sql import SPEND_TARGETS
from closecast.plans.supply_sql import CLASSIFIED_ORDERS, RUN_RATE_CTES
from closecast.sources.warehouse_sql import (
    AS_OF,
    DIMENSION_PERIOD_KEYS,
    DIMENSION_KEYS,
    IS_VALID_PERIOD,
    MONTHLY_FACTS,
    PERIOD,
    SPECIAL_DAYS,
    all_not_null,
    adjust_for_special_days,
    sheet,
)

FILTER_LOOKBACK_SQL = f"""
    SELECT event_date, category, subcategory, qty, (isodow(event_date) - 1)::INTEGER AS weekday,
           holiday IS NOT NULL AS special
    FROM ({RECENT_DAYS}) LEFT JOIN ({SPECIAL_DAYS}) USING (event_date) WHERE event_date < {AS_OF}"""

WEEKDAY_PROFILE_SQL = f"""
    SELECT category, subcategory, weekday,
           coalesce({round_half_even("avg(qty) FILTER (NOT special)")}, 0)::BIGINT AS baseline
    FROM (SELECT DISTINCT category, subcategory, unnest(range(7))::INTEGER AS weekday
          FROM ({RECENT_DAYS}))
    LEFT JOIN ({FILTER_LOOKBACK_SQL}) USING (category, subcategory, weekday) GROUP BY ALL"""

APPLY_DAY_FACTORS_SQL = f"""
    SELECT event_date, category, subcategory, holiday, non_working, tourist, baseline,
           {adjust_for_special_days("baseline")} AS forecast
    FROM ({WEEKDAY_PROFILE_SQL}) JOIN ({SPECIAL_DAYS}) ON weekday = isodow(event_date) - 1
    WHERE {format_period("event_date")} = {PERIOD}"""

HISTORICAL_SHARE_SQL = AREA_SHARES

ALLOCATE_BY_SHARE_SQL = f"""
    SELECT {DIMENSION_KEYS}, share, month_end,
           coalesce({round_half_even("month_end * share")}, 0)::BIGINT AS estimate
    FROM ({AREA_SHARES}) LEFT JOIN ({MONTH_END_PROJECTIONS}) USING (subcategory)"""

TARGET_VS_ACTUAL_SQL = f"""
    SELECT row_no, {DIMENSION_PERIOD_KEYS}, figure::DOUBLE AS target, coalesce(qty, 0) AS actual
    FROM {sheet("outpatient")} LEFT JOIN ({MONTHLY_VOLUMES}) USING ({DIMENSION_PERIOD_KEYS})"""

PERIOD_TARGET_TOTAL_SQL = f"""
    SELECT sheet, subcategory, sum(figure)::DOUBLE AS target
    FROM ({sheet("outpatient")} UNION ALL {sheet("pharmacy_qty")} UNION ALL {SPEND_TARGETS})
    WHERE period = {PERIOD} AND subcategory IS NOT NULL GROUP BY ALL"""

PRIOR_PERIOD_LOOKUP_SQL = f"""
    SELECT * FROM ({EFFECTIVE_RATES}) SEMI JOIN {sheet("outpatient")} USING ({DIMENSION_PERIOD_KEYS})"""

UNPIVOT_PERIODS_SQL = f"""
    SELECT row_no, sheet, {DIMENSION_KEYS}, substr(label, 2) AS period, cell,
           if(sheet = 'unit_price', {number("cell")}, {number("cell", "NULL", comma=True)})::DOUBLE
               AS figure
    FROM plan_grids UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]+$')))
    WHERE sheet IN ('unit_price', 'usage_rate')"""

FILTER_PERIODS_SQL = f"""
    SELECT period,
           CASE WHEN NOT {IS_VALID_PERIOD} THEN 'malformed'
                WHEN period <= {format_period(f"{AS_OF} - INTERVAL 5 MONTH")} THEN 'closed'
                WHEN period < {PERIOD} THEN 'settling' WHEN period = {PERIOD} THEN 'current'
                ELSE 'future' END AS status,
           count(*) AS row_count, coalesce(sum(qty), 0)::BIGINT AS qty
    FROM outpatient_auths WHERE period IS NOT NULL GROUP BY period"""

CLASSIFY_ROWS_SQL = f"""
    SELECT auth_id, event_date, supply_kind, creditor_id, supply_class, origin, period,
           qty::DOUBLE AS qty, amount::DOUBLE AS amount
    FROM ({CLASSIFIED_ORDERS})"""

BUSINESS_DAY_RUN_RATE_SQL = f"""
    WITH {RUN_RATE_CTES} SELECT origin, spent AS amount, elapsed, run_rate FROM rates"""

LOOKUP_CATEGORY_SQL = f"""
    SELECT service_id, period, qty, mapped_to AS service_category, count(*) AS listings
    FROM (SELECT service_id, period, sum(qty)::DOUBLE AS qty FROM ({MONTHLY_FACTS})
          WHERE report = 'disability' GROUP BY ALL)
    JOIN code_maps ON sheet = 'service' AND {strip("code")} = service_id
    WHERE {all_not_null("period, mapped_to")} GROUP BY ALL"""

LATEST_N_PERIODS_SQL = f"""
    SELECT zone, subzone, origin, period, qty::DOUBLE AS qty, amount::DOUBLE AS amount,
           rank() OVER (PARTITION BY zone, subzone, origin ORDER BY period DESC)::INTEGER AS recency
    FROM ({PROSTHESIS_SUMS}) WHERE period <> {PERIOD} AND {all_not_null("zone, subzone, origin")}
    QUALIFY recency <= 12"""
