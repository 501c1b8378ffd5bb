"""Join helpers that handle key skew and broadcast only small tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.aggregates import sum_by
from closecast.operators.columns import fill_zero

# Keys compress about 25x in Parquet, so Spark's default threshold of 10 MB on disk would let it
# broadcast millions of rows.
SMALL_TABLE_BYTES = 1024 * 1024

# Unique names compress far less, so the same row count takes about this many times the bytes.
DISTINCT_NAMES_FACTOR = 8

NARROWING_SLOTS = 1 << 22


def is_small(table: DataFrame, distinct_names: bool = False) -> bool:
    """Check whether a table fits in a single task, based on the size of its source files."""
    max_bytes = SMALL_TABLE_BYTES * (DISTINCT_NAMES_FACTOR if distinct_names else 1)
    return (
        int(table._jdf.queryExecution().analyzed().stats().sizeInBytes()) <= max_bytes
    )


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that grouping and ranking need no shuffle."""
    return table.coalesce(1) if is_small(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    distinct_names: bool = False,
) -> DataFrame:
    """Join a lookup ``table`` to rows whose join ``keys`` may be skewed.

    A small table is broadcast to avoid shuffling ``rows``. A larger one is rebalanced, because
    adaptive execution splits a skewed key across tasks only if both sides come directly from a
    shuffle, with no aggregation in between. Set ``distinct_names`` if every row of ``table``
    has a unique name, which raises the broadcast threshold.
    """
    can_broadcast = is_small(table, distinct_names)
    right = (
        F.broadcast(table) if can_broadcast else table.hint("rebalance").hint("merge")
    )
    return _join(rows, right, keys, how, nulls_match)


def pair_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data but have few rows per key.

    Neither is broadcast, and a side that was just grouped by the keys is not shuffled again.
    """
    return _join(rows, table.hint("merge"), keys, how, nulls_match)


def with_group_values(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the aggregates of a few large groups back to their rows.

    The size of the aggregates is only known at run time, so adaptive execution picks the join
    strategy. If it does not broadcast them, the rebalance lets it split the skewed groups.
    """
    return _join(rows, aggregates.hint("rebalance"), keys, "left", nulls_match=True)


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``batch``, plus a few false positives, without shuffling them.

    Keys are hashed into ``NARROWING_SLOTS`` buckets, which bounds the broadcast for any batch.
    """
    return _join_on_hash_buckets(rows, batch, keys, "left_semi")


def flag_candidate_rows(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that marks the rows ``prefilter_by_keys`` would keep."""
    joined = _join_on_hash_buckets(rows, batch, keys, "left")
    return joined.withColumn(flag_col, F.col("_slot").isNotNull()).drop("_slot")


def _join_on_hash_buckets(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NARROWING_SLOTS))
    batch_buckets = F.broadcast(batch.select(bucket.alias("_slot")).distinct())
    return rows.join(batch_buckets, bucket == F.col("_slot"), how)


def with_actuals(
    targets: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *measures: str,
    unique: bool = False,
) -> DataFrame:
    """Left join the facts, summed per key, to the targets and fill missing measures with 0.

    Facts without a matching target are dropped. Set ``unique`` if the target keys are unique,
    which rules out skew and allows a cheaper join.
    """
    join_fn = pair_up if unique else lookup
    return fill_zero(join_fn(targets, sum_by(facts, keys, *measures), keys), *measures)


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return rows.join(table, list(keys), how)
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
