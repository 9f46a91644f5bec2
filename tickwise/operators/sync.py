"""Plan a copy of the landing zone to a remote volume from two file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side(inventory: DataFrame, side: str) -> DataFrame:
    return inventory.filter(F.col("side") == side).select("relative_path", "length").dropDuplicates(
        ["relative_path"]
    )


def sync_plan(inventory: DataFrame, volume_root: str) -> DataFrame:
    """Local files absent remotely or of another length, with target paths."""
    local = _side(inventory, "local")
    remote = _side(inventory, "remote").withColumnRenamed("length", "_remote_length")
    todo = local.join(remote, "relative_path", "left").filter(
        F.col("_remote_length").isNull() | (F.col("_remote_length") != F.col("length"))
    )
    target = F.concat(F.lit(volume_root + "/raw/"), F.col("relative_path"))
    return todo.select(
        "relative_path",
        "length",
        target.alias("target_path"),
        F.regexp_replace(target, "/[^/]*$", "").alias("target_dir"),
    )


def sync_skipped(inventory: DataFrame) -> DataFrame:
    """Count of local files already present remotely with the same length."""
    local = _side(inventory, "local")
    remote = _side(inventory, "remote")
    return local.join(remote, ["relative_path", "length"], "left_semi").agg(
        F.count(F.lit(1)).alias("skipped")
    )


def sync_target_dirs(plan: DataFrame) -> DataFrame:
    """Distinct folders to create before copying."""
    return plan.select("target_dir").distinct()
