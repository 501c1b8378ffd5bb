"""DuckDB SQL for the row counts and volume staged by a backfill of closed outpatient months."""

from closecast.functions.cells_sql import format_period
from closecast.sources.warehouse_sql import AS_OF

OUTPATIENT_PERIOD_BACKFILL_SQL = f"""
    SELECT period, count(*) AS row_count, coalesce(sum(qty), 0)::BIGINT AS qty
    FROM outpatient_auths
    WHERE period BETWEEN '202506' AND {format_period(f"{AS_OF} - INTERVAL 5 MONTH")}
      AND period SIMILAR TO '[0-9]{{4}}(0[1-9]|1[0-2])'
    GROUP BY period"""
