"""What being in the index, joining it and leaving it does to returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.calendar import price_panel, session_index, sessions_between
from tickwise.operators.features import with_ret_1
from tickwise.operators.membership import build_membership, change_events, current_tickers, latest_pull


def survivorship_return_gap(
    prices: DataFrame, sessions: DataFrame, changes: DataFrame, constituents: DataFrame, holdout: str = "2023-01-01"
) -> DataFrame:
    """``year, sessions, pit_return, today_return, gap``: an equal-weight index of the
    members of each day against one of today's members.

    A session counts the tickers that were members on the session before. Sessions
    on which either index has no return are left out of both.
    """
    # a ticker has as many intervals as the change log gives it, so they fit a row
    held = build_membership(changes, constituents).groupBy("ticker").agg(F.collect_set(F.struct("start_date", "end_date")).alias("held"))
    today = current_tickers(constituents).withColumn("today", F.lit(True))
    before = session_index(sessions).select((F.col("sid") + 1).alias("sid"), F.col("session_date").alias("before"))
    returns = with_ret_1(price_panel(prices, sessions, holdout)).select("ticker", "sid", "date", "ret_1")
    rows = returns.where(F.col("ret_1").isNotNull()).join(held, "ticker").join(today, "ticker", "left").join(F.broadcast(before), "sid")

    def covers(interval: F.Column) -> F.Column:
        started = interval.start_date.isNull() | (interval.start_date <= F.col("before"))
        return started & (interval.end_date.isNull() | (interval.end_date > F.col("before")))

    daily = rows.groupBy("date").agg(
        F.avg(F.when(F.exists("held", covers), F.col("ret_1"))).alias("pit"), F.avg(F.when(F.col("today"), F.col("ret_1"))).alias("today")
    )
    years = daily.dropna().groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.product(1 + F.col("pit")) - 1).alias("pit_return"),
        (F.product(1 + F.col("today")) - 1).alias("today_return"),
    )
    return years.withColumn("gap", F.col("today_return") - F.col("pit_return"))


def index_change_effect(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    benchmark: str,
    w: int = 20,
    holdout: str = "2023-01-01",
) -> DataFrame:
    """``kind, rel_session, events, mean_abnormal, t_stat, cum_abnormal``: how prices
    move around additions and removals.

    Session 0 is the first on or after the change, and a return is abnormal by what
    it exceeds the benchmark's. Every kind has a row for each of the sessions from
    ``-w`` to ``w``.
    """
    events = change_events(latest_pull(changes)).distinct().where(F.col("date") < F.lit(holdout).cast("date"))
    events = events.select("ticker", "kind", F.lit("0001-01-01").cast("date").alias("_start"), F.date_sub("date", 1).alias("_eve"))
    around = F.explode(F.sequence(F.lit(-w), F.lit(w))).alias("rel_session")
    windows = sessions_between(events, sessions, "_start", "_eve", "earlier").select("ticker", "kind", "earlier", around)
    windows = windows.withColumn("sid", F.col("earlier") + 1 + F.col("rel_session"))

    wanted = events.select("ticker").distinct()
    returns = with_ret_1(price_panel(prices.join(wanted, "ticker", "left_semi"), sessions, holdout)).select("ticker", "sid", "ret_1")
    # one row per session
    market = with_ret_1(price_panel(prices.where(F.col("ticker") == benchmark), sessions, holdout)).select("sid", F.col("ret_1").alias("market"))
    abnormal = windows.join(returns, ["ticker", "sid"]).join(F.broadcast(market), "sid").withColumn("abnormal", F.col("ret_1") - F.col("market"))
    mean, deviation, n = F.avg("abnormal"), F.stddev_samp("abnormal"), F.count("abnormal")
    found = abnormal.groupBy("kind", "rel_session").agg(
        n.alias("events"), mean.alias("mean_abnormal"), F.when((n > 1) & (deviation != 0), mean / (deviation / F.sqrt(n))).alias("t_stat")
    )
    kinds = prices.sparkSession.createDataFrame([("add",), ("remove",)], "kind string")
    so_far = Window.partitionBy("kind").orderBy("rel_session")
    return kinds.select("kind", around).join(found, ["kind", "rel_session"], "left").select(
        "kind",
        "rel_session",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "mean_abnormal",
        "t_stat",
        F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(so_far).alias("cum_abnormal"),
    )
