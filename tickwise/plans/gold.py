"""Keeping the gold feature table up to date as pulls land.

A new pull mostly brings a few bars of each ticker, and restates little. So only
tickers in new pulls are looked at, and of these only the ones whose filled price or
volume changed on some session get new features; all other rows are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.calendar import price_panel
from tickwise.operators.features import gold_features
from tickwise.session import checkpoint_dir
from tickwise.sources.landing import current_version, one_commit, read_published, write_table

KEYS = ("ticker", "date")


def changed_sessions(prices: DataFrame, sessions: DataFrame, through: str, holdout: str) -> DataFrame:
    """``ticker, first_changed, last_changed, changed_sessions, new_sessions``: how
    the pulls after ``through`` change each ticker's panel of prices and volumes."""
    touched = prices.where(F.col("pull_id") > through).select("ticker").distinct()
    prices = prices.join(touched, "ticker", "left_semi")

    def panel(rows: DataFrame) -> DataFrame:
        return price_panel(rows, sessions, holdout, extra=("volume",)).select(*KEYS, "p", "volume")

    old = panel(prices.where(F.col("pull_id") <= through))
    held = old.select(*KEYS, F.struct("p", "volume").alias("held"))
    both = panel(prices).join(held, [*KEYS], "left").where(~F.struct("p", "volume").eqNullSafe(F.col("held")))
    return both.groupBy("ticker").agg(
        F.min("date").alias("first_changed"),
        F.max("date").alias("last_changed"),
        F.count(F.lit(1)).alias("changed_sessions"),
        F.count_if(F.col("held").isNull()).alias("new_sessions"),
    )


def _publish(gold: DataFrame, prices: DataFrame, out_root: str) -> None:
    """The features together with the newest pull that they are made from."""
    with one_commit(prices.sparkSession, out_root) as folder:
        write_table(gold, f"{folder}/gold_features", KEYS, already_partitioned=True)
        write_table(prices.agg(F.max("pull_id").alias("pull_id")), f"{folder}/through")


def update_gold_features(
    prices: DataFrame, sessions: DataFrame, out_root: str, since: str | None = None, holdout: str = "2023-01-01"
) -> DataFrame:
    """Take all pulls that the gold table lacks into it, and return what changed
    (see :func:`changed_sessions`).

    Without a table, one is first made of the pulls before ``since``, by default the
    newest pull. The update appears with one commit; without new pulls, nothing is
    written. Read the table with ``read_published(spark, out_root, table="gold_features")``.
    """
    spark = prices.sparkSession
    if current_version(spark, out_root) is None:
        since = since or prices.agg(F.max("pull_id")).first()[0]
        earlier = prices.where(F.col("pull_id") < since)
        _publish(gold_features(earlier, sessions, holdout), earlier, out_root)
    through = read_published(spark, out_root, table="through").first()[0] or ""
    checkpoint_dir(spark)
    changes = changed_sessions(prices, sessions, through, holdout).checkpoint(eager=True)
    if prices.where(F.col("pull_id") > through).isEmpty():
        return changes
    gold = read_published(spark, out_root, table="gold_features")
    again = gold_features(prices.join(changes, "ticker", "left_semi"), sessions, holdout)
    _publish(gold.join(changes, "ticker", "left_anti").unionByName(again), prices, out_root)
    return changes
