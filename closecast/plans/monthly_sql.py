"""The disability and prosthesis reports in DuckDB SQL."""

from closecast.functions.cells_sql import format_period, round_half_even, strip
from closecast.sources.warehouse_sql import AS_OF, MONTHLY_FACTS, PERIOD, all_not_null


def _build_trailing_averages_sql(
    category: str, totals_sql: str, group_keys: str, measures: list[str]
) -> str:
    avg_exprs = ", ".join(
        round_half_even(
            f"(sum({name}) FILTER (age <= {n}))::DOUBLE / count(*) FILTER (age <= {n})"
        )
        + f"::BIGINT AS avg_{name}_{n}"
        for name in measures
        for n in (6, 12)
    )
    cast_exprs = ", ".join(f"{name}::DOUBLE AS {name}" for name in measures)
    return f"""
        WITH sums AS (SELECT * FROM ({totals_sql}) WHERE {all_not_null(f"{group_keys}, period")}),
        averages AS (
            SELECT {group_keys}, {format_period(f"{AS_OF} - INTERVAL 1 MONTH")} AS period, {avg_exprs}
            FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY period DESC) AS age
                  FROM sums WHERE period <> {PERIOD})
            GROUP BY {group_keys})
        SELECT '{category}' AS category, * REPLACE ({cast_exprs})
        FROM sums LEFT JOIN averages USING ({group_keys}, period)"""


_DISABILITY_SUMS = f"""
    SELECT mapped_to AS service_category, zone, subzone, period, sum(qty) AS qty
    FROM ({MONTHLY_FACTS}) JOIN code_maps ON sheet = 'service' AND {strip("code")} = service_id
    WHERE report = 'disability' GROUP BY ALL"""

PROSTHESIS_SUMS = f"""
    SELECT zone, subzone, period, origin, sum(qty) AS qty, sum(amount) AS amount
    FROM ({MONTHLY_FACTS}) WHERE report = 'prosthesis' GROUP BY ALL"""

DISABILITY_MONTHLY_SQL = _build_trailing_averages_sql(
    "disability", _DISABILITY_SUMS, "service_category, zone, subzone", ["qty"]
)

PROSTHESIS_MONTHLY_SQL = _build_trailing_averages_sql(
    "prosthesis", PROSTHESIS_SUMS, "zone, subzone, origin", ["qty", "amount"]
)
