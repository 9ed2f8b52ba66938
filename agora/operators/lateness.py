"""Late messages: behind the running maximum broker time of their partition.

Within a topic partition, in offset order, a message is late when its
timestamp is more than ``delay`` earlier than the largest timestamp among lower
offsets.  A running maximum over a whole partition would put a partition (a
third of a three-partition topic) into one task, so it is computed as a
two-level prefix scan: offsets are cut into fixed-size blocks, each block's
maximum is carried forward over the (few) block rows, and the scan inside a
block is a window bounded by the block size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1 << 20


def running_max_before(df: DataFrame, group: list[str], order: str, value: str,
                       block: int = BLOCK_OFFSETS) -> DataFrame:
    """Add ``prior_max``: max of ``value`` over rows of the group with a smaller ``order``.

    ``order`` is an integer column whose values are unique within the group.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    block_max = blocked.groupBy(*group, "_block").agg(F.max(value).alias("_block_max"))
    # One row per block: even with no group columns this window stays small.
    carry_w = (Window.partitionBy(*group).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = block_max.select(*group, "_block",
                               F.max("_block_max").over(carry_w).alias("_carry"))
    inner_w = (Window.partitionBy(*group, "_block").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    scanned = blocked.withColumn("_inner", F.max(value).over(inner_w))
    joined = scanned.join(carried, [*group, "_block"], "left")
    prior = F.greatest(F.col("_inner"), F.col("_carry"))
    return joined.withColumn("prior_max", prior).drop("_block", "_inner", "_carry")


def late_messages(positions: DataFrame, delay_s: int = 600) -> DataFrame:
    """Per partition: positions, late positions and the largest delay in seconds."""
    scanned = running_max_before(positions, ["topic", "partition"], "offset", "timestamp")
    delay = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.col("prior_max").isNotNull() & (delay > F.lit(float(delay_s)))
    return (scanned.withColumn("_late", late).withColumn("_delay", F.when(late, delay))
            .groupBy("partition").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("_late"), 1)).alias("late_messages"),
                F.max("_delay").alias("max_delay_s")))
