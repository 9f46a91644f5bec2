"""Telling documents apart and carrying decisions back to whole rows.

``doc_id`` should be unique but may repeat or be null. A document is therefore
known by its id together with a hash of its text, and rows equal in both are
numbered, so that a decision finds exactly one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir

BROADCAST_ROWS = 500_000


def text_key() -> Column:
    return F.xxhash64(F.col("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text_key`` and ``_repeat``: 1 for the first of the rows
    that share id and text, 2 for the next, and so on."""
    keyed = docs.withColumn("_text_key", text_key())
    same = Window.partitionBy("doc_id", "_text_key").orderBy("_text_key")
    return keyed.withColumn("_repeat", F.row_number().over(same))


def with_decisions(docs: DataFrame, decisions: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``docs`` that ``decisions`` (doc_id, _text_key, _repeat and
    ``columns``) names, each with its ``columns``."""
    right = decisions.select(
        F.col("doc_id").alias("_d_id"),
        F.col("_text_key").alias("_d_key"),
        F.col("_repeat").alias("_d_repeat"),
        *columns,
    )
    left = numbered(docs)
    met = (
        left["doc_id"].eqNullSafe(right["_d_id"])
        & (left["_text_key"] == right["_d_key"])
        & (left["_repeat"] == right["_d_repeat"])
    )
    return left.join(right, met).select(*docs.columns, *columns)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small(df: DataFrame) -> DataFrame:
    """A saved table, marked for broadcast only if its counted rows (a few
    fixed-width columns each) stay within ``BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts add up to about ``size`` bytes, or a longer
    text and those that fit behind it."""
    total = np.cumsum(pc.binary_length(batch.column(batch.schema.get_field_index(column))).to_numpy(zero_copy_only=False))
    starts = np.flatnonzero(np.diff((total - 1) // size, prepend=-1)) if len(total) else []
    edges = sorted({0, *map(int, starts), len(total)})
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)
