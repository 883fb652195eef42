"""Positions of rows in a total export order, computed without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``, which must be total.

    A global sort range-partitions the rows over many tasks; each row's index inside its sorted
    partition comes from ``monotonically_increasing_id``, and the partition's offset from a
    running sum over per-partition counts (one small row per partition). The sorted rows are
    checkpointed to the session's checkpoint folder, so the ids stay fixed if a task is retried
    and the sort is not repeated for the counts.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("__part", "__offset")
    index_in_part = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), _ROW_BITS)
    numbered = sorted_rows.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__offset") + index_in_part + 1).drop("__part", "__id", "__offset")
