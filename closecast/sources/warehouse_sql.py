"""DuckDB SQL for the cleaned inputs, over views named after the input tables."""

from collections.abc import Mapping
from datetime import date

from closecast.domain import RUN_DATE
from closecast.functions.cells_sql import (
    parse_iso_date,
    format_period,
    number,
    round_half_even,
    strip,
)

AS_OF = f"DATE '{RUN_DATE}'"
PERIOD = format_period(AS_OF)

IS_VALID_PERIOD = "regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')"

DIMENSION_KEYS = "category, subcategory, zone, subzone"
DIMENSION_PERIOD_KEYS = f"{DIMENSION_KEYS}, period"

SPECIAL_DAYS = rf"""
    SELECT event_date, bool_or(kind = 'holiday') AS holiday,
           bool_or(kind = 'non_working') AS non_working, bool_or(kind = 'tourist') AS tourist
    FROM (SELECT try_strptime(regexp_extract({strip("event_date")}, '^\d\d?/\d\d?/\d{{4}}$'),
                              '%d/%m/%Y')::DATE AS event_date,
                 lower({strip("kind")}) AS kind
          FROM special_days)
    WHERE event_date IS NOT NULL AND kind IN ('holiday', 'non_working', 'tourist')
    GROUP BY event_date"""

OUTPATIENT_FACTS = (
    f"SELECT * REPLACE ({parse_iso_date()} AS event_date) FROM outpatient_auths"
)

PHARMACY_FACTS = f"""
    SELECT * REPLACE ({parse_iso_date()} AS event_date, {number("qty")} AS qty,
                      {number("amount")} AS amount)
    FROM pharmacy_auths"""

SUPPLY_FACTS = f"""
    SELECT * REPLACE ({parse_iso_date()} AS event_date, {strip("period")} AS period,
                      {strip("supply_kind")} AS supply_kind, {strip("origin")} AS origin,
                      {strip("creditor_id")} AS creditor_id, {number("qty")} AS qty,
                      {number("amount")} AS amount)
    FROM supply_auths"""

MONTHLY_FACTS = f"""
    SELECT * REPLACE ({strip("period")} AS period, {strip("service_id")} AS service_id,
                      {number("qty")} AS qty, {number("amount")} AS amount)
    FROM monthly_auths"""


def sheet(name: str, table: str = "subzone_plans", **parse_options) -> str:
    """Build a subquery for a long-format planning sheet, with ``figure`` parsed as a number."""
    figure = number("figure", **parse_options)
    return (
        f"(SELECT * REPLACE ({figure} AS figure) FROM {table} WHERE sheet = '{name}')"
    )


def unpivot_plan_grid(name: str, **parse_options) -> str:
    """Build a subquery that unpivots a wide planning sheet to one row per cell."""
    return f"""(
        SELECT row_no, {DIMENSION_KEYS}, substr(label, 2) AS period, {number("cell", **parse_options)} AS figure
        FROM plan_grids UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]+$')))
        WHERE sheet = '{name}')"""


def all_not_null(keys: str) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))


def days(start_date: str, end_date: str) -> str:
    """Build a SELECT expression that yields one ``event_date`` per day of an inclusive range."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE AS event_date"


def adjust_for_special_days(baseline: str) -> str:
    """Scale the baseline for each special-day flag set on the row, rounding after each step."""
    for kind, factor in [
        ("holiday", "0.10"),
        ("non_working", "0.50"),
        ("tourist", "0.25"),
    ]:
        baseline = round_half_even(
            f"{baseline} * (CASE WHEN {kind} THEN {factor} ELSE 1 END)::DOUBLE"
        )
    return f"{baseline}::BIGINT"


def with_run_date(query: str, run_date: date | str) -> str:
    """Rewrite the query to use a different run date."""
    return query.replace(AS_OF, f"DATE '{run_date}'")


def with_table_overrides(query: str, overrides: Mapping[str, str]) -> str:
    """Override tables in the query with CTEs, which may select from the original tables."""
    override_ctes = ", ".join(
        f"changed_{table} AS ({sql})" for table, sql in overrides.items()
    )
    alias_ctes = ", ".join(
        f"{table} AS (SELECT * FROM changed_{table})" for table in overrides
    )
    return f"WITH {override_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


def with_table_filter(query: str, table: str, condition: str) -> str:
    """Rewrite the query to read only the rows of ``table`` that satisfy ``condition``."""
    return with_table_overrides(
        query, {table: f"SELECT * FROM {table} WHERE {condition}"}
    )
