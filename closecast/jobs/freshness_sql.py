"""The freshness check in DuckDB SQL."""

from closecast.functions.cells_sql import strip

WAREHOUSE_FRESHNESS_SQL = f"""
    SELECT process_kind, process_name,
           if(strftime(moment, '%Y-%m-%d %H:%M:%S') = written AND year(moment) > 0,
              strftime(moment, '%d/%m/%Y %H:%M'), last_updated) AS last_updated
    FROM (SELECT *, {strip("last_updated")} AS written,
                 try_strptime(written, '%Y-%m-%d %H:%M:%S') AS moment
          FROM process_control)
    WHERE (process_kind = 'process' AND process_id IN ('6', '14', '17', '37'))
       OR (process_kind = 'dataset' AND process_id IN ('ds1', 'ds2'))"""
