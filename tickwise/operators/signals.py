"""Many signals at once: which of them work, and how they work together."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.calendar import session_index
from tickwise.operators.features import FORWARD_HORIZONS
from tickwise.operators.membership import build_membership, member_rows
from tickwise.operators.research import percent_ranks, rank_cross_section, signal_panel, spreads_from_ranked

SCREENED = (
    "ret_1", "ret_20", "ret_60", "ret_252", "mom_12_1", "rev_5", "vol_20", "avg_volume_20", "abnormal_volume",
    "dist_high_252", "drawdown",
)
LEARNED = ("mom_12_1", "rev_5", "vol_20", "dist_high_252")


def spreads_of_signals(
    prices: DataFrame, sessions: DataFrame, changes: DataFrame, constituents: DataFrame,
    signals: tuple[str, ...] = SCREENED, holdout: str = "2023-01-01",
) -> DataFrame:
    """``signal, horizon, date, spread``: the decile spread of every signal at every
    horizon. All signals are ranked in one shuffle, on signal and date."""
    forward = [f"fwd_{h}" for h in FORWARD_HORIZONS]
    features = signal_panel(prices, sessions, holdout).select("ticker", "date", *forward, *(F.col(s).cast("double") for s in signals))
    members = member_rows(features, build_membership(changes, constituents))
    rows = members.unpivot(["ticker", "date", *forward], list(signals), "signal", "value").where(F.col("value").isNotNull())
    ranked = rank_cross_section(rows, "value", groups=("signal", "date"))
    ends = [F.avg(F.when(F.col("decile") == 10, F.col(f))) - F.avg(F.when(F.col("decile") == 1, F.col(f))) for f in forward]
    spreads = ranked.groupBy("signal", "date").agg(*(end.alias(str(h)) for h, end in zip(FORWARD_HORIZONS, ends)))
    long = spreads.unpivot(["signal", "date"], list(map(str, FORWARD_HORIZONS)), "horizon", "spread")
    return long.select("signal", F.col("horizon").cast("int").alias("horizon"), "date", "spread")


def newey_west_by_signal(spreads: DataFrame) -> DataFrame:
    """``signal, horizon, n_dates, mean_spread, hit_rate, nw_t`` of daily spreads, with
    Bartlett weights up to a lag of ``horizon - 1``.

    A signal's spreads at one horizon are one row per session, so they fit a task.
    """
    one = Window.partitionBy("signal", "horizon")
    deviation = F.col("spread") - F.avg("spread").over(one)
    rows = spreads.where(F.col("spread").isNotNull()).withColumn("_d", deviation)
    earlier = sum(
        F.greatest(1 - F.lit(lag) / F.col("horizon"), F.lit(0.0)) * F.coalesce(F.lag("_d", lag).over(one.orderBy("date")), F.lit(0.0))
        for lag in range(1, max(FORWARD_HORIZONS))
    )
    n, mean = F.count(F.lit(1)), F.avg("spread")
    error = F.sqrt(F.sum("_product")) / n
    return rows.withColumn("_product", F.col("_d") * (F.col("_d") + 2 * earlier)).groupBy("signal", "horizon").agg(
        n.alias("n_dates"),
        mean.alias("mean_spread"),
        F.avg(F.when(F.col("spread") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        F.when((n >= F.col("horizon")) & (error != 0), mean / error).alias("nw_t"),
    )


def with_p_values(tests: DataFrame) -> DataFrame:
    """Adds ``p_value``, two-sided and normal, and ``p_adjusted``, which holds for all
    tests together (Holm). Tests without ``nw_t`` have neither and don't count.

    For tables of a few tests, which are ordered in one task.
    """
    # Spark has no error function
    two_sided = F.udf(lambda t: None if t is None else math.erfc(abs(t) / math.sqrt(2)), "double")
    in_order = Window.orderBy(F.col("p_value").asc_nulls_last(), "signal", "horizon")
    ranked = tests.withColumn("p_value", two_sided("nw_t")).withColumn("_left", F.count("p_value").over(Window.partitionBy()) + 1 - F.row_number().over(in_order))
    highest = F.max(F.col("_left") * F.col("p_value")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    adjusted = F.when(F.col("p_value").isNotNull(), F.least(highest, F.lit(1.0)))
    return ranked.withColumn("p_adjusted", adjusted).drop("_left")


def signal_screen(spreads: DataFrame, signals: tuple[str, ...] = SCREENED) -> DataFrame:
    """Every signal at every horizon tested on its daily ``spreads`` (see
    :func:`spreads_of_signals`), corrected for the number of tests. Those without
    any spread are in the result as well."""
    tests = [(signal, horizon) for signal in signals for horizon in FORWARD_HORIZONS]
    grid = spreads.sparkSession.createDataFrame(tests, "signal string, horizon int")
    return with_p_values(grid.join(newey_west_by_signal(spreads), ["signal", "horizon"], "left").fillna(0, ["n_dates"]))


def ranked_signals(
    prices: DataFrame, sessions: DataFrame, changes: DataFrame, constituents: DataFrame,
    signals: tuple[str, ...] = LEARNED, holdout: str = "2023-01-01",
) -> DataFrame:
    """Percent rank of each signal among the members that hold all of them, with ``fwd``,
    the return over the next 21 sessions, and ``target``, by how much it exceeds the
    mean of the date."""
    ranks = percent_ranks(prices, sessions, changes, constituents, list(signals), holdout, ["fwd_21"])
    target = F.col("fwd_21") - F.avg("fwd_21").over(Window.partitionBy("date"))
    return ranks.withColumn("target", target).withColumnRenamed("fwd_21", "fwd")


def learned_signal(ranked: DataFrame, sessions: DataFrame, signals: tuple[str, ...] = LEARNED) -> DataFrame:
    """Signals weighted by what past years teach, tested on each following year.

    ``ranked`` comes from :func:`ranked_signals`. A year's weights are the least-squares
    coefficients of ``target`` on the ranks, over all rows whose target was known
    before the year began. Years whose rows don't determine them are left out.

    A least-squares fit needs only sums of products, so the rows are added up per
    year, and only these sums are solved in Python.
    """
    ahead = F.year(F.lead("session_date", 21).over(Window.orderBy("session_date")))
    known = session_index(sessions).select(F.col("session_date").alias("date"), ahead.alias("known"))
    terms = {"one": F.lit(1.0), **{s: F.col(s) for s in signals}, "target": F.col("target")}
    names, weights = list(terms), [f"w_{s}" for s in signals]
    pairs = list(combinations_with_replacement(names, 2))
    sums = (
        ranked.where(F.col("target").isNotNull())
        .join(F.broadcast(known), "date")
        .groupBy("known")
        .agg(*(F.sum(terms[a] * terms[b]).alias(f"{a}*{b}") for a, b in pairs))
    )
    years = ranked.select(F.year("date").alias("test_year")).distinct()

    def solve(key: tuple, past: pd.DataFrame) -> pd.DataFrame:
        total = past.sum()
        moments = np.array([[total.get(f"{a}*{b}", total.get(f"{b}*{a}")) for b in names] for a in names])
        n, mean = moments[0, 0], moments[0] / moments[0, 0]
        spread = moments / n - np.outer(mean, mean)
        x, xy = spread[1:-1, 1:-1], spread[1:-1, -1]
        unique = np.linalg.eigvalsh(x)[0] > 1e-12
        return pd.DataFrame([[key[0], round(n), *np.linalg.solve(x, xy)]] if unique else [])

    fitted = years.join(F.broadcast(sums), F.col("known") < F.col("test_year")).groupBy("test_year").applyInPandas(
        solve, ", ".join(["test_year int", "n_train long", *(f"{w} double" for w in weights)])
    )
    score = sum(F.col(f"w_{s}") * F.col(s) for s in signals)
    scored = ranked.join(F.broadcast(fitted), F.year("date") == F.col("test_year")).withColumn("score", score)
    spreads = spreads_from_ranked(rank_cross_section(scored, "score", groups=("test_year", "date")), "fwd", ("test_year", "date"))
    tested = spreads.groupBy("test_year").agg(
        F.count("spread").alias("n_dates"),
        F.avg("spread").alias("mean_spread"),
        F.avg(F.when(F.col("spread").isNotNull(), (F.col("spread") > 0).cast("double"))).alias("hit_rate"),
    )
    return fitted.join(tested, "test_year").select("test_year", "n_train", *weights, "n_dates", "mean_spread", "hit_rate")
