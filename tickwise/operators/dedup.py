"""Latest pull wins.

The landing zone keeps every pull; a key's current row is the one from the
greatest pull id, then the latest ``pulled_at``, then the greatest provider,
then the greatest source file. Rows equal in all four are copies, so the
choice is deterministic and independent of row order.

Plan: one shuffle on the key. ``row_number() == 1`` is planned as a window
group limit, which also runs before the exchange, so repeated pulls of a key
are thinned map-side. A key holds at most one row per pull and file, so no key
is hot even when one ticker holds a large share of the landed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import nan_to_null

# Tie-break order of "latest": pull id, then pulled_at, provider, source file.
LATEST_ORDER = ("pull_id", "pulled_at", "provider", "source_file")

BAR_KEY = ("ticker", "date")
ACTION_KEY = ("ticker", "date", "action_type")


def dedup_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row of the latest pull, all columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*(F.col(c).desc() for c in LATEST_ORDER))
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_latest_bars(prices: DataFrame) -> DataFrame:
    """Current landed bar per (ticker, date), with its lineage columns."""
    return dedup_latest(prices, BAR_KEY)


def dedup_latest_actions(actions: DataFrame) -> DataFrame:
    """Current corporate action per (ticker, date, action_type)."""
    return dedup_latest(actions, ACTION_KEY)


def silver_bars(prices: DataFrame) -> DataFrame:
    """Typed current bars: NaN turned into NULL, lineage reduced to the
    winning provider and pull id. Bad values stay for the quality checks."""
    cur = dedup_latest_bars(prices)
    return cur.select(
        "ticker",
        "date",
        *(nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")),
        "volume",
        "provider",
        "pull_id",
    )
