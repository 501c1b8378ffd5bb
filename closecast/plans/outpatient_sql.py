"""The outpatient reports in DuckDB SQL."""

from closecast.functions.cells_sql import format_period, round_half_even
from closecast.sources.warehouse_sql import (
    AS_OF,
    DIMENSION_PERIOD_KEYS,
    DIMENSION_KEYS,
    OUTPATIENT_FACTS,
    PERIOD,
    SPECIAL_DAYS,
    days,
    unpivot_plan_grid,
    all_not_null,
    adjust_for_special_days,
    sheet,
)

MAPPED_FACTS = f"""
    WITH by_code AS (
        SELECT * FROM code_maps
        QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet, code)),
    by_result AS (
        SELECT * FROM code_maps WHERE sheet = 'category'
        QUALIFY row_no = max(row_no) OVER (PARTITION BY mapped_to))
    SELECT f.* REPLACE (coalesce(f.qty, 0) AS qty), c.mapped_to AS category,
           coalesce(s.mapped_to, d.fallback) AS subcategory, s.mapped_to IS NULL AS defaulted
    FROM ({OUTPATIENT_FACTS}) f
    LEFT JOIN by_code c ON c.sheet = 'category' AND c.code = f.src_category
    LEFT JOIN by_code s ON s.sheet = 'subcategory' AND s.code = f.src_category || f.src_subcategory
    LEFT JOIN by_result d ON d.mapped_to = c.mapped_to"""

MAP_HIERARCHY_SQL = f"""
    SELECT auth_id, src_category, src_subcategory, category, subcategory FROM ({MAPPED_FACTS})"""

BUILD_RATE_CARD_SQL = f"""
    WITH prices AS (
        SELECT * FROM {unpivot_plan_grid("unit_price")}
        QUALIFY row_no = max(row_no) OVER (PARTITION BY {DIMENSION_KEYS})),
    adjustments AS (
        SELECT * FROM {sheet("adjustment", "company_plans", default=1, comma=True)}
        QUALIFY row_no = max(row_no) OVER (PARTITION BY category, zone, period)),
    conversions AS (
        SELECT * FROM {sheet("conversion", "company_plans", default=1, comma=True)}
        QUALIFY row_no = max(row_no) OVER (PARTITION BY category, subcategory, zone, period))
    SELECT p.category, p.subcategory, p.zone, p.subzone, p.period, p.figure::DOUBLE AS unit_price,
           a.figure::DOUBLE AS adjustment, c.figure::DOUBLE AS conversion
    FROM prices p
    LEFT JOIN adjustments a
        ON a.category IS NOT DISTINCT FROM p.category AND a.zone IS NOT DISTINCT FROM p.zone
        AND a.period = p.period
    LEFT JOIN conversions c
        ON c.category IS NOT DISTINCT FROM p.category AND c.zone IS NOT DISTINCT FROM p.zone
        AND c.subcategory IS NOT DISTINCT FROM p.subcategory AND c.period = p.period"""

RECENT_DAYS = f"""
    SELECT event_date, category, subcategory, sum(qty)::BIGINT AS qty FROM ({MAPPED_FACTS})
    WHERE event_date >= {AS_OF} - 30 AND {all_not_null("category, subcategory")} GROUP BY ALL"""

OUTPATIENT_DAILY_SQL = f"""
    WITH sums AS ({RECENT_DAYS}), special AS ({SPECIAL_DAYS}),
    baselines AS (
        SELECT category, subcategory, isodow(event_date) AS weekday, {round_half_even("avg(qty)")} AS mean
        FROM sums ANTI JOIN special USING (event_date) WHERE event_date < {AS_OF} GROUP BY ALL),
    series AS (SELECT DISTINCT category, subcategory, max(event_date) OVER () AS latest FROM sums),
    spine AS (
        SELECT category, subcategory, {days("date_trunc('month', latest)", "last_day(latest)")}
        FROM series),
    filled AS (
        SELECT event_date, category, subcategory, coalesce(qty, 0) AS actual,
               {adjust_for_special_days("coalesce(mean, 0)")} AS forecast
        FROM (SELECT *, isodow(event_date) AS weekday FROM spine)
        LEFT JOIN sums USING (event_date, category, subcategory)
        LEFT JOIN baselines USING (category, subcategory, weekday)
        LEFT JOIN special USING (event_date)),
    numbered AS (
        SELECT *, row_number() OVER w AS place, sum(actual) OVER w AS running FROM filled
        WINDOW w AS (PARTITION BY subcategory ORDER BY category, event_date)),
    anchors AS (
        SELECT subcategory, max(place) AS last_place, arg_max(running, place) AS last_running
        FROM numbered WHERE actual > 0 GROUP BY ALL),
    targets AS (
        SELECT subcategory, trunc(sum(figure))::BIGINT AS target FROM {sheet("outpatient")}
        WHERE period = {PERIOD} GROUP BY ALL)
    SELECT event_date, category, subcategory, actual, forecast,
           (CASE WHEN event_date < {AS_OF} THEN running ELSE 0 END)::BIGINT AS cum_actual,
           (CASE WHEN event_date < {AS_OF} THEN 0
                 WHEN actual > 0 THEN running
                 ELSE coalesce(last_running, 0)
                      + sum(CASE WHEN place > coalesce(last_place, 0) THEN forecast ELSE 0 END)
                        OVER (PARTITION BY subcategory ORDER BY place)
            END)::BIGINT AS cum_projected,
           target
    FROM numbered LEFT JOIN anchors USING (subcategory) LEFT JOIN targets USING (subcategory)"""

MONTH_END_PROJECTIONS = f"""
    SELECT subcategory, last(cum_projected ORDER BY category, event_date) AS month_end
    FROM ({OUTPATIENT_DAILY_SQL}) GROUP BY subcategory"""

AREA_SHARES = f"""
    SELECT *, sum(history) OVER w::BIGINT AS group_total,
           coalesce(history::DOUBLE / nullif(sum(history) OVER w, 0)::DOUBLE, 0) AS share
    FROM (SELECT {DIMENSION_KEYS}, coalesce(sum(qty) FILTER (period < {PERIOD}), 0)::BIGINT AS history
          FROM ({MAPPED_FACTS}) WHERE {all_not_null(DIMENSION_PERIOD_KEYS)} GROUP BY ALL)
    WINDOW w AS (PARTITION BY subcategory)"""

MONTHLY_VOLUMES = f"SELECT {DIMENSION_PERIOD_KEYS}, sum(qty)::BIGINT AS qty FROM ({MAPPED_FACTS}) GROUP BY ALL"

OUTPATIENT_ALLOCATION_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, sum(figure)::DOUBLE AS target, sum(coalesce(qty, 0))::BIGINT AS actual,
           sum(CASE WHEN period <> {PERIOD} THEN coalesce(qty, 0)
                    WHEN day({AS_OF}) > 10 THEN coalesce({round_half_even("month_end * share")}, 0)::BIGINT
                    ELSE 0 END)::BIGINT AS projected
    FROM {sheet("outpatient")}
    LEFT JOIN ({MONTHLY_VOLUMES}) USING ({DIMENSION_PERIOD_KEYS})
    LEFT JOIN ({AREA_SHARES}) USING ({DIMENSION_KEYS})
    LEFT JOIN ({MONTH_END_PROJECTIONS}) USING (subcategory)
    WHERE {all_not_null(DIMENSION_PERIOD_KEYS)} GROUP BY ALL"""

EFFECTIVE_RATES = f"""
    WITH card AS ({BUILD_RATE_CARD_SQL}),
    month_before AS (
        SELECT {DIMENSION_KEYS}, conversion AS earlier,
               {format_period("strptime(period, '%Y%m') + INTERVAL 1 MONTH")} AS period
        FROM card)
    SELECT {DIMENSION_PERIOD_KEYS}, unit_price, adjustment, coalesce(earlier, conversion) AS conversion
    FROM card LEFT JOIN month_before USING ({DIMENSION_PERIOD_KEYS})"""

_PRICED_ALLOCATION = f"""
    SELECT *, period < {PERIOD} OR (period = {PERIOD} AND day({AS_OF}) > 10) AS shown
    FROM ({OUTPATIENT_ALLOCATION_SQL}) LEFT JOIN ({EFFECTIVE_RATES}) USING ({DIMENSION_PERIOD_KEYS})"""

OUTPATIENT_VARIANCE_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, target, actual, projected,
           CASE WHEN shown THEN projected - actual ELSE 0 END AS remaining,
           coalesce(adjustment * gap, 0) AS valued_gap, coalesce(gap, 0) AS valued_gap_total
    FROM (SELECT *, CASE WHEN shown THEN conversion * unit_price * (projected - target) END AS gap
          FROM ({_PRICED_ALLOCATION}))"""

OUTPATIENT_VALUATION_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS},
           coalesce(conversion * unit_price * actual * adjustment, 0) AS actual_value,
           coalesce(conversion * unit_price * projected * adjustment, 0) AS projected_value,
           coalesce(conversion * unit_price * target * adjustment, 0) AS target_value
    FROM ({_PRICED_ALLOCATION})
    WHERE period BETWEEN year({AS_OF} - INTERVAL 6 MONTH) || '07' AND {PERIOD}"""

PLAN_VALUATION_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, target, unit_price, adjustment, conversion,
           coalesce(conversion * unit_price * target * adjustment, 0) AS target_value
    FROM (SELECT {DIMENSION_PERIOD_KEYS}, sum(figure)::DOUBLE AS target FROM {sheet("outpatient")}
          WHERE {all_not_null(DIMENSION_PERIOD_KEYS)} GROUP BY ALL)
    LEFT JOIN ({EFFECTIVE_RATES}) USING ({DIMENSION_PERIOD_KEYS})"""

OUTPATIENT_OTHER_SQL = """
    SELECT src_category AS category, src_subcategory AS subcategory, zone, subzone, period,
           service_id, service_desc, auth_id, report, origin, order_type, qty, amount, loaded_at
    FROM monthly_auths WHERE report = 'outpatient_other'"""
