"""Input data quality checks in DuckDB SQL."""

from closecast.functions.cells_sql import parse_iso_date, number, strip
from closecast.plans.outpatient_sql import MAPPED_FACTS, EFFECTIVE_RATES
from closecast.plans.quality import AUDITED_COLUMNS
from closecast.sources.warehouse_sql import (
    DIMENSION_PERIOD_KEYS,
    IS_VALID_PERIOD,
    MONTHLY_FACTS,
    OUTPATIENT_FACTS,
    PERIOD,
    PHARMACY_FACTS,
    unpivot_plan_grid,
    all_not_null,
    sheet,
)

ORPHAN_ZONES_SQL = " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, zone, subzone, coalesce(sum(qty), 0)::DOUBLE AS qty
        FROM ({facts_sql}) ANTI JOIN {reference_sql} USING (zone, subzone)
        WHERE {all_not_null("zone, subzone")} GROUP BY zone, subzone"""
    for check_name, facts_sql, reference_sql in [
        ("outpatient_targets", OUTPATIENT_FACTS, sheet("outpatient")),
        ("outpatient_prices", OUTPATIENT_FACTS, unpivot_plan_grid("unit_price")),
        ("pharmacy_qty_targets", PHARMACY_FACTS, sheet("pharmacy_qty")),
        ("pharmacy_spend_targets", PHARMACY_FACTS, sheet("pharmacy_spend")),
    ]
)

REZONED_SUBZONES_SQL = f"""
    WITH leaders AS (
        SELECT zone, subzone, period, count(*) AS row_count, coalesce(sum(qty), 0) AS qty
        FROM outpatient_auths
        WHERE {IS_VALID_PERIOD} AND period <= {PERIOD} AND {all_not_null("zone, subzone")}
        GROUP BY zone, subzone, period
        QUALIFY row_number() OVER (PARTITION BY subzone, period
                                   ORDER BY count(*) DESC, zone DESC) = 1),
    unbroken AS (
        SELECT l.* FROM leaders l ANTI JOIN leaders later
        ON later.subzone = l.subzone AND later.period > l.period AND later.zone <> l.zone),
    planned AS (SELECT DISTINCT zone, subzone FROM {sheet("outpatient")} WHERE period = {PERIOD})
    SELECT f.subzone, p.zone AS planned_zone, f.zone AS current_zone, min(period) AS first_period,
           sum(qty)::BIGINT AS qty, sum(row_count)::BIGINT AS row_count
    FROM (SELECT * FROM unbroken ANTI JOIN planned USING (zone, subzone)) f
    JOIN planned p ON p.subzone = f.subzone AND p.zone <> f.zone
    GROUP BY ALL HAVING sum(f.row_count) >= 2"""

KEYS_WITHOUT_MULTIPLIER_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, min(row_no) AS first_row_no, sum(figure)::DOUBLE AS target, unit_price,
           adjustment IS NULL AS missing_adjustment, conversion IS NULL AS missing_conversion
    FROM {sheet("outpatient")} JOIN ({EFFECTIVE_RATES}) USING ({DIMENSION_PERIOD_KEYS})
    WHERE adjustment IS NULL OR conversion IS NULL GROUP BY ALL"""

KEYS_WITHOUT_VALUE_SQL = f"""
    SELECT {DIMENSION_PERIOD_KEYS}, min(row_no) AS first_row_no
    FROM {sheet("outpatient")} t
    ANTI JOIN {unpivot_plan_grid("unit_price")} p
        ON p.category IS NOT DISTINCT FROM t.category AND p.zone IS NOT DISTINCT FROM t.zone
        AND p.subcategory IS NOT DISTINCT FROM t.subcategory
        AND p.subzone IS NOT DISTINCT FROM t.subzone AND p.period = t.period
    GROUP BY ALL"""

FINDINGS_DIGEST_SQL = f"""
    WITH findings AS (
        SELECT check_name,
               row_number() OVER (PARTITION BY check_name ORDER BY zone, subzone) AS place,
               zone || ' / ' || subzone AS finding, qty
        FROM ({ORPHAN_ZONES_SQL})
        UNION ALL
        SELECT 'outpatient_unpriced_keys', row_number() OVER (ORDER BY first_row_no),
               concat(category, ' | ', subcategory, ' | ', zone, ' | ', subzone, ' | ', period),
               NULL
        FROM ({KEYS_WITHOUT_VALUE_SQL}))
    SELECT check_name, place::INTEGER AS position, finding, qty, count(*) OVER w AS findings,
           greatest(count(*) OVER w - 10, 0) AS not_shown
    FROM findings WINDOW w AS (PARTITION BY check_name) QUALIFY place <= 10"""

UNMAPPED_CODES_SQL = f"""
    SELECT 'outpatient' AS line, src_category AS code, src_subcategory AS subcode,
           if(category IS NULL OR subcategory IS NULL, 'dropped', 'defaulted') AS outcome,
           count(*) AS row_count, sum(qty)::DOUBLE AS qty
    FROM ({MAPPED_FACTS}) WHERE category IS NULL OR defaulted GROUP BY ALL
    UNION ALL
    SELECT 'disability', service_id, NULL, 'dropped', count(*), sum(qty)::DOUBLE
    FROM ({MONTHLY_FACTS})
    ANTI JOIN code_maps
        ON sheet = 'service' AND {strip("code")} = service_id AND mapped_to IS NOT NULL
    WHERE report = 'disability' GROUP BY service_id"""

DUPLICATE_SHEET_KEYS_SQL = f"""
    SELECT sheet, {DIMENSION_PERIOD_KEYS}, count(*) AS row_count, min(row_no) AS first_row_no,
           max(row_no) AS last_row_no,
           count(DISTINCT if(sheet = 'pharmacy_spend', {number("figure", comma=True)},
                             {number("figure")})) > 1 AS conflicting
    FROM subzone_plans GROUP BY sheet, {DIMENSION_PERIOD_KEYS} HAVING count(*) > 1"""

VOLUME_RECONCILIATION_SQL = f"""
    SELECT period, sum(qty)::BIGINT AS source_qty,
           sum(if(fate = 'unmapped', qty, 0))::BIGINT AS unmapped_qty,
           sum(if(fate = 'keyless', qty, 0))::BIGINT AS keyless_qty,
           sum(if(fate = 'unplanned', qty, 0))::BIGINT AS unplanned_qty,
           sum(if(fate = 'planned', qty, 0))::BIGINT AS planned_qty,
           sum(if(fate = 'planned', qty * (listings - 1), 0))::BIGINT AS doubled_qty
    FROM (SELECT *, CASE WHEN category IS NULL OR subcategory IS NULL THEN 'unmapped'
                         WHEN zone IS NULL OR subzone IS NULL OR period IS NULL THEN 'keyless'
                         WHEN listings IS NULL THEN 'unplanned' ELSE 'planned' END AS fate
          FROM ({MAPPED_FACTS})
          LEFT JOIN (SELECT {DIMENSION_PERIOD_KEYS}, count(*) AS listings FROM {sheet("outpatient")}
                     GROUP BY ALL) USING ({DIMENSION_PERIOD_KEYS}))
    GROUP BY period"""

UNREADABLE_CELL_AUDIT_SQL = " UNION ALL ".join(
    f"""(WITH unreadable AS (
            SELECT {column} AS cell FROM {table} WHERE {column} IS NOT NULL
            AND {parse_iso_date() if column == "event_date" else number(column, "NULL")} IS NULL)
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               (SELECT count(*) FROM unreadable) AS unreadable_count,
               (SELECT cell FROM unreadable GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1)
                   AS commonest_unreadable
        FROM {table})"""
    for table, columns in AUDITED_COLUMNS.items()
    for column in columns
)
