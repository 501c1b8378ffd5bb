"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles few rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.numbers import total
from closecast.operators.columns import quoted
from closecast.operators.filters import in_current_period

DIGEST_MODULUS = 1 << 64

# By default, JSON timestamps have millisecond precision and use the session time zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def sum_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum measures per key. Rows with a null key are dropped and null measures count as 0."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in measures))
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, excluding any that contain a null."""
    return drop_null_keys(df, keys).select(*keys).distinct()


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Column | str = "row_no",
) -> DataFrame:
    """Return ``value_cols`` from the last row per key. Null values and null keys are kept."""
    last_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order).alias("picked")
    )
    return last_rows.select(*keys, "picked.*")


def first_by(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the row with the lowest ``row_no`` per key."""
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), "row_no").alias("picked")
    )
    return first_rows.select(*keys, "picked.*")


def period_total(
    targets: DataFrame, keys: Sequence[str], measure: str, as_of: date
) -> DataFrame:
    """Sum ``measure`` per key for the current period."""
    return sum_by(targets.filter(in_current_period(as_of)), keys, measure)


def hash_row(df: DataFrame) -> Column:
    """Return a 64-bit hash of all values in a row, independent of column order.

    Spark's hash skips nulls, so each non-null value is paired with its column name. This
    distinguishes nulls in different columns, while an all-null column has no effect. Arrays,
    structs and maps are serialised to JSON, which preserves their nulls and is always hashable.
    """
    hash_inputs = []
    for name, dtype in sorted(df.dtypes):
        column = F.col(quoted(name))
        is_nested = dtype.startswith(("array", "struct", "map", "variant"))
        hash_inputs += [
            F.when(column.isNotNull(), name),
            F.to_json(column, LOSSLESS_JSON_OPTIONS) if is_nested else column,
        ]
    return F.xxhash64(*hash_inputs)


def aggregate_digest_parts(df: DataFrame) -> Column:
    """Sum row hashes for ``combine_digest_parts``, in 32-bit halves to avoid overflow."""
    return F.array(
        *(
            F.sum(F.shiftright(F.shiftleft(hash_row(df), shift), 32))
            for shift in (0, 32)
        )
    )


def combine_digest_parts(parts: Sequence[int | None]) -> int:
    """Return an additive, order-independent 64-bit digest of all rows, including duplicates."""
    high, low = (part or 0 for part in parts)
    return ((high << 32) + low) % DIGEST_MODULUS


def fingerprint(df: DataFrame) -> str:
    """Return a checksum string of the DataFrame's contents, independent of row order."""
    return str(combine_digest_parts(df.agg(aggregate_digest_parts(df)).first()[0]))
