"""Global 1-based positions in sort order without funnelling rows into one task.

A window without ``partitionBy`` would move every row to a single task.
Instead the rows are range-partitioned and sorted, each row gets its index
within its partition, the per-partition row counts (one number per
partition) become offsets, and position = offset + index.  The sorted copy
is published first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 2 ** 33  # monotonically_increasing_id puts the partition id above bit 33


def global_positions(df: DataFrame, order_col: str, store, name: str, position_col: str = "position") -> DataFrame:
    ordered = df.orderBy(order_col).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = store.publish_and_read(ordered, name)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    pos = F.col("_offset") + (F.col("_mid") - F.col("_pid").cast("bigint") * F.lit(_PARTITION_SHIFT)) + F.lit(1)
    return ordered.join(F.broadcast(offsets), "_pid").select(
        *[c for c in df.columns], pos.cast("int").alias(position_col)
    )
