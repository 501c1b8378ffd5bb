"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.windows import running
from closecast.operators.joins import with_group_values
from closecast.runtime import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so no group is shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number the rows of each group from 1, distributing large groups across tasks.

    Range partitioning splits groups across consecutive partitions. A row's ``position`` is its
    rank in its group and partition plus the group's row count in earlier partitions. The sorted
    rows are materialized because range boundaries are sampled and would change on recomputation.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {
        "piece": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(id_columns))
    partition_stats = indexed.groupBy(*keys, "piece").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("size").over(running(keys, "piece")) - F.col("last_serial")
    offsets = partition_stats.select(*keys, "piece", offset.alias("shift"))
    with_offsets = with_group_values(indexed, offsets, [*keys, "piece"])
    return with_offsets.selectExpr(*df.columns, "serial + shift AS position")
