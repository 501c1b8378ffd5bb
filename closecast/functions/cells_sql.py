"""DuckDB expressions for parsing cells and rounding, shared by the ``*_sql`` modules."""


def strip(cell: str) -> str:
    return rf"regexp_replace({cell}, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')"


def number(cell: str, default: int | str = 0, comma: bool = False) -> str:
    text = strip(f"replace({cell}, ',', '.')" if comma else cell)
    numeric_text = rf"regexp_extract({text}, '^[+-]?\d{{1,12}}(\.\d{{1,6}})?$')"
    return f"coalesce(try_cast({numeric_text} AS DECIMAL(18, 6)), {default})"


def parse_iso_date(cell: str = "event_date") -> str:
    date_expr = (
        rf"try_cast(regexp_extract({strip(cell)}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"
    )
    return f"CASE WHEN year({date_expr}) > 0 THEN {date_expr} END"


def round_half_even(value: str) -> str:
    """Return SQL that rounds a double to a whole number using half-even rounding."""
    return f"round_even(({value})::DOUBLE, 0)"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds a decimal amount to two places using half-even rounding."""
    is_even_tie = f"abs({amount}) * 100 % 2 = 0.5"
    return f"(CASE WHEN {is_even_tie} THEN trunc({amount}, 2) ELSE round({amount}, 2) END)::DECIMAL(38, 2)"


def format_period(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m')"
