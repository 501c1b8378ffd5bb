"""Parsers for text cells. Unparseable values become null and never raise or produce NaN.

Spark's casts are too lenient for manually entered values: they accept ``1d``, ``nan`` and
``2026-1``. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers are decimals until the last step, so sums are exact and do not depend on row order.
NUMBER_TYPE = "decimal(18,6)"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_NUMBER_PATTERN = r"[+-]?\d{1,12}(?:\.\d{1,6})?"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DAY_FIRST_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"
_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN} \d\d:\d\d:\d\d"


def strip(cell: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_extract(cell, r"(?sU)\A\s*+(.*\S)?", 1)


def blank_to_null(cell: Column | str) -> Column:
    return F.nullif(cell, F.lit(""))


def number(cell: Column | str, default: int | None = 0, comma: bool = False) -> Column:
    """Parse a decimal, falling back to ``default``. With ``comma``, ``0,8`` parses as 0.8."""
    text = F.replace(cell, F.lit(","), F.lit(".")) if comma else cell
    value = _extract_matching(text, _NUMBER_PATTERN).try_cast(NUMBER_TYPE)
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_iso_date(cell: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid.

    The cast is already strict for ten-character strings with both dashes in place and a digit at
    each end. Nearly all values take this fast path and skip the much slower regex.
    """
    text = (F.col(cell) if isinstance(cell, str) else cell).cast("string")
    has_dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    has_digit_ends = text.between("0001", ":") & F.substring(text, 10, 1).between(
        "0", "9"
    )
    safe_to_cast = (F.octet_length(text) == 10) & has_dashes & has_digit_ends
    return (
        F.when(safe_to_cast, text)
        .otherwise(_extract_matching(text, _ISO_DATE_PATTERN))
        .try_cast("date")
    )


def parse_day_first_date(cell: Column | str) -> Column:
    """Parse a ``d/M/yyyy`` date, with or without leading zeros."""
    parts = F.split(_extract_matching(cell, _DAY_FIRST_PATTERN), "/")
    return F.array_join(F.reverse(parts), "-").try_cast("date")


def parse_timestamp(cell: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without a time zone."""
    return _extract_matching(cell, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def _extract_matching(cell: Column | str, pattern: str) -> Column:
    """Return the trimmed text on a full match, otherwise an empty string, which casts to null."""
    return F.regexp_extract(cell, rf"\A(?U:\s*+)({pattern})(?U:\s*+)\z", 1)
