"""Audits of the landing zone and the ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_status_counts(log: DataFrame) -> DataFrame:
    """Price-load log rows per status."""
    return (
        log.filter(F.col("dataset") == "prices")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("tickers"))
    )


def pull_restatements(prices: DataFrame) -> DataFrame:
    """Bars whose close or volume changed between consecutive pulls of one provider.

    First one row per (provider, pull, ticker, date): the latest pulled_at,
    then the greatest file. That ``row_number() == 1`` also runs before the
    exchange, so exact copies of a key are thinned map-side however many there
    are. Then each kept row is compared with the previous pull's row of the
    same (provider, ticker, date); NULL equals NULL and NaN equals NaN.
    """
    per_pull = Window.partitionBy("provider", "pull_id", "ticker", "date").orderBy(
        F.col("pulled_at").desc(), F.col("source_file").desc()
    )
    kept = (
        prices.select("provider", "pull_id", "pulled_at", "source_file", "ticker", "date", "close", "volume")
        .withColumn("_rank", F.row_number().over(per_pull))
        .filter(F.col("_rank") == 1)
    )
    w = Window.partitionBy("provider", "ticker", "date").orderBy("pull_id")
    compared = kept.select(
        "provider",
        "ticker",
        "date",
        "pull_id",
        F.lag("pull_id").over(w).alias("prev_pull_id"),
        "close",
        F.lag("close").over(w).alias("prev_close"),
        "volume",
        F.lag("volume").over(w).alias("prev_volume"),
    )
    changed = ~F.col("close").eqNullSafe(F.col("prev_close")) | ~F.col("volume").eqNullSafe(
        F.col("prev_volume")
    )
    return compared.filter(F.col("prev_pull_id").isNotNull() & changed)


def pull_summary(prices: DataFrame) -> DataFrame:
    """Size and coverage of each landed (provider, pull), and how many of its
    keys no earlier pull of any provider held."""
    sizes = prices.groupBy("provider", "pull_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("source_file").alias("files"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    keys = prices.select("provider", "pull_id", "ticker", "date").distinct()
    first_pull = F.min("pull_id").over(Window.partitionBy("ticker", "date"))
    new = (
        keys.withColumn("_first", first_pull)
        .filter(F.col("pull_id") == F.col("_first"))
        .groupBy("provider", "pull_id")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    return sizes.join(new, ["provider", "pull_id"], "left").select(
        "provider",
        "pull_id",
        F.col("rows").cast("long"),
        F.col("tickers").cast("long"),
        F.col("files").cast("long"),
        "first_date",
        "last_date",
        F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
    )


def partial_pulls(prices: DataFrame, log: DataFrame) -> DataFrame:
    """Landed (provider, pull) pairs whose run wrote no price log rows."""
    logged = log.filter(F.col("dataset") == "prices").select("provider", "pull_id").distinct()
    landed = prices.groupBy("provider", "pull_id").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )
    return landed.join(logged, ["provider", "pull_id"], "left_anti").select(
        "provider", "pull_id", F.col("files").cast("long"), F.col("rows").cast("long")
    )


def log_landed_reconciliation(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Keys (provider, pull, ticker) where logged ok price rows differ from
    landed rows; a key missing on one side counts 0 there."""
    logged = (
        log.filter((F.col("dataset") == "prices") & (F.col("status") == "ok"))
        .groupBy("provider", "pull_id", "ticker")
        .agg(F.sum("rows").alias("logged_rows"))
    )
    landed = prices.groupBy("provider", "pull_id", "ticker").agg(F.count(F.lit(1)).alias("landed_rows"))
    l, r = logged.alias("l"), landed.alias("r")
    cond = (
        F.col("l.provider").eqNullSafe(F.col("r.provider"))
        & F.col("l.pull_id").eqNullSafe(F.col("r.pull_id"))
        & F.col("l.ticker").eqNullSafe(F.col("r.ticker"))
    )
    both = l.join(r, cond, "full_outer").select(
        F.coalesce("l.provider", "r.provider").alias("provider"),
        F.coalesce("l.pull_id", "r.pull_id").alias("pull_id"),
        F.coalesce("l.ticker", "r.ticker").alias("ticker"),
        F.coalesce("l.logged_rows", F.lit(0)).cast("long").alias("logged_rows"),
        F.coalesce("r.landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
    )
    return both.filter(F.col("logged_rows") != F.col("landed_rows"))


def restatement_impact(prices: DataFrame) -> DataFrame:
    """Per (provider, ticker): how many bars a later pull restated, over which
    dates, and the largest relative close change among them (both closes real
    and above 0), to size what restatements do to research inputs."""
    r = pull_restatements(prices)
    c = F.when(~F.isnan("close") & (F.col("close") > 0), F.col("close"))
    pc = F.when(~F.isnan("prev_close") & (F.col("prev_close") > 0), F.col("prev_close"))
    change = F.abs(F.try_divide(c, pc) - 1.0)
    return r.groupBy("provider", "ticker").agg(
        F.count(F.lit(1)).alias("restated_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max(change).alias("max_close_change"),
    )
