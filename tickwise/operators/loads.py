"""Incremental load planning.

The plan is a DataFrame (ticker, fetch_start): never held -> the history
start; held up to today -> skipped; otherwise a week before the last held bar,
so late vendor corrections inside that week are fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.coverage import latest_price_dates
from tickwise.operators.sequence import rank_within
from tickwise.operators.vendor import extract_actions

OVERLAP_DAYS = 7
MODES = ("full", "incremental")


def plan_incremental(
    prices: DataFrame, requests: DataFrame, start: str, today: str, mode: str = "incremental"
) -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    wanted = requests.select("ticker").distinct()
    start_d = F.lit(start).cast("date")
    if mode == "full":
        return wanted.select("ticker", start_d.alias("fetch_start"))
    held = wanted.join(latest_price_dates(prices), "ticker", "left")
    return held.filter(
        F.col("last_date").isNull() | (F.col("last_date") < F.lit(today).cast("date"))
    ).select(
        "ticker",
        F.coalesce(F.date_sub("last_date", OVERLAP_DAYS), start_d).alias("fetch_start"),
    )


def fetch_batches(plan: DataFrame, batch_size: int = 100) -> DataFrame:
    """Vendor calls: tickers sharing a fetch start, ascending, cut into
    batches of ``batch_size``. Positions are computed without gathering a
    fetch start's tickers into one task; only a batch (bounded by
    ``batch_size``) is ever collected into a list."""
    ranked = rank_within(plan.select("fetch_start", "ticker"), "fetch_start", "ticker")
    batched = ranked.withColumn("batch_no", ((F.col("position") - 1) / batch_size).cast("int"))
    return batched.groupBy("fetch_start", "batch_no").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


def split_repull(
    prices: DataFrame, requests: DataFrame, drop: DataFrame, start: str, today: str
) -> DataFrame:
    """Tickers whose download shows a split on or after their planned fetch
    start; they are reloaded from ``start``."""
    plan = plan_incremental(prices, requests, start, today, "incremental")
    splits = extract_actions(drop, requests).filter(F.col("action_type") == "split").select("ticker", "date")
    hits = splits.join(plan, "ticker", "inner").filter(F.col("date") >= F.col("fetch_start"))
    return hits.groupBy("ticker").agg(F.min("date").alias("first_split")).select(
        "ticker", F.lit(start).cast("date").alias("reload_start"), "first_split"
    )
