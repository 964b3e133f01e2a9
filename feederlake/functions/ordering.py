"""Distributed global numbering (1..n in a total order) without a single-task window.

Rows are range-partitioned and sorted on the order keys, each row gets its
partition index and its index inside the partition, and a table with one row per
partition (its size is bounded by the partition count) supplies each partition's
offset.  The ranged data is checkpointed to the session's checkpoint folder
first, so the counts and the rows come from the same materialised partitions
even if executors are lost or adaptive execution re-plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_off"))
