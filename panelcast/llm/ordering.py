"""Global row numbers from DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its low bits


def number_rows(df: DataFrame, order_cols: list[str], name: str = "row_index") -> DataFrame:
    """Number all rows from 0 in the order of ``order_cols`` (nulls first).

    The rows are range-partitioned and sorted, then checkpointed, so that
    every later read sees the same partitions. A row's number is its place in
    its partition plus the rows in the partitions before it; only that count,
    one row per partition, meets in one task. Pass slim rows: all columns are
    shuffled and written once. Rows that tie get different numbers in any
    order. An empty table stays empty.
    """
    placed = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .checkpoint()
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_place", _ROW_BITS))
        .withColumn("_place", F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part")
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_place") + F.col("_offset"))
        .drop("_part", "_place", "_offset")
    )
