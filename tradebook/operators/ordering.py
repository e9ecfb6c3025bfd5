"""Stable report order and 1-based positions without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order.

    The rows are range-partitioned and sorted, checkpointed (so that every later read sees the
    same partitions), counted per partition, and numbered from per-partition offsets. Only the
    offsets, one row per partition, are combined in one place; the rows themselves stay spread
    over the cluster. `order` must be total (end with a unique key) for positions to be stable.
    """
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a size bound set by the partition count, never by the data.
    numbered = ranked.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return (numbered
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                        .cast("long"))
            .drop("_pid", "_mid", "_offset", "_first"))
