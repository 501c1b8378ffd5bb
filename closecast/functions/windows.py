"""Window frame helpers. Partition size should be bounded by the days or periods per key."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec


def running(
    partition_by: Sequence[Column | str], *order_by: Column | str
) -> WindowSpec:
    """Return a cumulative window from the start of the partition through the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Extend the frame of ``window`` to the entire partition, reusing its sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
