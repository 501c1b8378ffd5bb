"""Row-level and key-level diffs between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.aggregates import hash_row
from closecast.operators.columns import quoted, union_by_name
from closecast.operators.joins import prefilter_by_keys

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def diff_rows(
    before: DataFrame, after: DataFrame, change_col: str = "change"
) -> DataFrame:
    """Return rows whose count differs between snapshots, with the net change in ``change_col``.

    Comparison is null-safe, and a column missing from one side is treated as null. An updated row
    appears as its old version with -1 and its new version with 1. Both sides are scanned twice: the
    first pass shuffles only row hashes, and the second only rows whose hash counts differ.
    """
    snapshots = [(before, -1), (after, 1)]
    signed_df = union_by_name(
        df.withColumn("_sign", F.lit(sign)) for df, sign in snapshots
    )
    values_df = signed_df.drop("_sign")
    signed_df = signed_df.withColumn("_hash", hash_row(values_df))

    def get_net_changes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        net_counts = df.groupBy(*map(quoted, columns)).agg(
            F.sum("_sign").alias("_sign")
        )
        return net_counts.filter("_sign != 0")

    candidates = prefilter_by_keys(
        signed_df, get_net_changes(signed_df, ["_hash"]), ["_hash"]
    )
    return get_net_changes(candidates, values_df.columns).withColumnRenamed(
        "_sign", change_col
    )


def diff_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str], change_col: str = "change"
) -> DataFrame:
    """Label each key in either snapshot as inserted, updated, deleted or unchanged.

    The label is written to ``change_col``. Null keys are kept. A duplicate key is unchanged if it
    has the same rows with the same counts. Non-key columns are shuffled only as a hash, which is
    partially summed per key on the map side.
    """
    keys = list(map(quoted, keys))
    hashes = union_by_name(
        df.select(*keys, hash_row(df).cast("decimal(20, 0)").alias(hash_col))
        for df, hash_col in [(before, "_old"), (after, "_new")]
    )
    old_hash, new_hash = F.sum("_old"), F.sum("_new")
    change_type = (
        F.when(old_hash.isNull(), INSERTED)
        .when(new_hash.isNull(), DELETED)
        .when(old_hash != new_hash, UPDATED)
    )
    return hashes.groupBy(*keys).agg(change_type.otherwise(UNCHANGED).alias(change_col))
