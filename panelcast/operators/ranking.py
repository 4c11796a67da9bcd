"""Exact global positions without pulling a table into one task.

``running_totals`` gives every row the total weight of the rows before it in
a global order. The table is range-partitioned on the order columns and sorted
within partitions; each partition computes its local running sum in Arrow
batches, and a table with one row per partition turns those into global
offsets. No task ever holds more than its own partition, unlike a window with
no ``partitionBy``, which moves the whole table into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partition_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _local_running_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    running = 0
    for pdf in batches:
        inclusive = pdf["_w"].cumsum() + running
        if len(inclusive):
            running = int(inclusive.iloc[-1])
        pdf["_local"] = inclusive.astype("int64")
        yield pdf


def running_totals(
    df: DataFrame,
    order_cols: list[str],
    weight: Column | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_before`` and ``cum_incl``: total weight before / through a row.

    The order must be total (ties broken by the caller) for positions to be
    well defined. Weights default to 1, so ``cum_before`` is the 0-based
    position of the row. Pass only the columns needed: every column crosses
    into Arrow once.
    """
    n_parts = partitions or _partition_count(df)
    if weight is None:
        w = F.lit(1).cast("long")
    else:
        w = (F.col(weight) if isinstance(weight, str) else weight).cast("long")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = T.StructType([*ranged.schema.fields, T.StructField("_local", T.LongType())])
    # Materialise the partition ids once: later jobs read the same numbering.
    local = ranged.mapInPandas(_local_running_sum, schema).checkpoint()
    totals = local.groupBy("_pid").agg(F.sum("_w").alias("_tot"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_tot").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumns(
        {
            "cum_incl": F.col("_local") + F.col("_offset"),
            "cum_before": F.col("_local") + F.col("_offset") - F.col("_w"),
        }
    ).drop("_pid", "_local", "_offset", "_w")
