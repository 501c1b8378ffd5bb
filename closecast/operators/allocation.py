"""Allocate a total across the rows of a group.

Group totals are aggregated and joined back, because a window would put a whole group in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.numbers import (
    as_double,
    null_to_zero,
    safe_divide,
    round_to_integer,
)
from closecast.operators.joins import with_group_values
from closecast.operators.ranking import with_row_number
from closecast.runtime import materialize


def with_share(df: DataFrame, group_keys: Sequence[str], weight: str) -> DataFrame:
    """Add ``group_total`` and each row's ``share`` of it, which is 0 if the total is 0.

    If ``group_keys`` is empty, the whole DataFrame is one group.
    """
    totals = df.groupBy(*group_keys).agg(F.sum(weight).alias("group_total"))
    if group_keys:
        df = with_group_values(df, totals, group_keys)
    else:
        df = df.withColumn("group_total", totals.scalar())
    return df.withColumn("share", null_to_zero(safe_divide(weight, "group_total")))


def allocate_by_share(amount: Column | str, share: Column) -> Column:
    """Round ``amount * share`` to an integer, 0 if null. Results may not sum to ``amount``."""
    return null_to_zero(round_to_integer(as_double(amount) * share))


def allocate_largest_remainder(
    df: DataFrame,
    group_keys: Sequence[str],
    amount: str,
    weight: str,
    ties: Sequence[str],
) -> DataFrame:
    """Add ``allocated``: integer units proportional to ``weight`` that sum to ``amount``.

    Each row gets its quota rounded down. Leftover units go to the largest remainders, with
    ``ties`` as the tiebreaker. A group whose weights are all 0 is allocated nothing.
    """
    df = materialize(df)
    totals = df.groupBy(*group_keys).agg(
        F.greatest(F.sum(weight), F.lit(1)).alias("divisor")
    )
    product = f"CAST({amount} AS decimal(19,0)) * CAST({weight} AS decimal(19,0))"
    quotas = (
        with_group_values(df, totals, group_keys)
        .withColumn("remainder", F.expr(f"CAST(pmod({product}, divisor) AS bigint)"))
        .withColumn("units", F.expr(f"({product} - remainder) DIV divisor"))
    )
    leftover_units = quotas.groupBy(*group_keys).agg(
        F.expr("sum(CAST(remainder AS decimal(19,0))) DIV max(divisor) AS spare")
    )
    ranked = with_row_number(quotas, group_keys, [F.desc("remainder"), *ties])
    return with_group_values(ranked, leftover_units, group_keys).selectExpr(
        *df.columns, "units + if(position <= spare, 1, 0) AS allocated"
    )
