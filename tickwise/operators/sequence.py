"""Positions within groups without sending a group to one task.

``row_number()`` over ``partitionBy(group)`` sorts each whole group in a
single task, which fails when one group holds most of the rows (every ticker
of a full load shares one fetch start, for example). Here the rows are range
partitioned on (group, order) so a large group spreads over many tasks; each
task numbers its rows locally, and a small table of per-task counts gives each
task's offset within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir


def rank_within(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its ``group``,
    ordered by ``order``, which must be unique within a group.

    The locally numbered rows are checkpointed once so the numbering is stable
    across the two uses below and across task retries.
    """
    ordered = df.repartitionByRange(group, order).sortWithinPartitions(group, order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    # one row per (task, group) boundary: bounded by tasks + groups
    joined = tagged.join(F.broadcast(offsets.select("_pid", group, "_first", "_before")), ["_pid", group])
    position = F.col("_before") + (F.col("_local") - F.col("_first")) + 1
    return joined.withColumn(name, position.cast("long")).drop("_pid", "_local", "_first", "_before")
