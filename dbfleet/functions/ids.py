"""Consecutive row numbers over a sorted DataFrame without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead the
rows are range-sorted across partitions, each row takes its position inside its
partition, and a per-partition offset (one small row per partition) is added.  The
sorted rows are checkpointed first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.session import ensure_checkpoint_dir


def consecutive_ids(df: DataFrame, order: list, name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in the order of ``order`` (which must be unique)."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id())
                 .checkpoint())
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_part", "_off")
    # one row per partition: its size is bounded by the partition count, not by the data
    out = sorted_df.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + local + F.lit(start)).cast("long")) \
        .drop("_part", "_mono", "_off")
