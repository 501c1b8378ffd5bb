"""The control totals of a run in DuckDB SQL."""

from collections.abc import Sequence


def control_totals(
    report: str,
    query: str,
    control_expr: str,
    destinations: Sequence[str] = ("export", "snapshot", "serving"),
) -> str:
    """Return SQL for a query's row count and sum of ``control_expr``, one row per destination."""
    return f"""
        SELECT '{report}' AS report, unnest({list(destinations)}) AS destination, *
        FROM (SELECT count(*) AS row_count, coalesce(sum({control_expr}), 0)::DOUBLE AS control_total
              FROM ({query}))"""
