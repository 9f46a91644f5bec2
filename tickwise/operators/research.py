"""Cross-sectional signal research.

Signals are computed per ticker on the full panel (so new index members keep
their look-back), then restricted to the tickers that are members on each
date, then ranked per date. The per-date rank is the one shuffle on date; all
statistics after it run on one-row-per-date tables, which are bounded by the
calendar (about 250 rows a year), so ordering them in a single partition is
safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.calendar import price_panel, session_index
from tickwise.operators.features import FORWARD_HORIZONS, gold_features
from tickwise.operators.membership import build_membership, latest_pull, member_rows

MIN_NAMES = 10


def signal_panel(
    prices: DataFrame,
    sessions: DataFrame,
    holdout: str | None,
    horizon: int | None = None,
) -> DataFrame:
    extra = () if horizon is None or horizon in FORWARD_HORIZONS else (horizon,)
    return gold_features(prices, sessions, holdout=holdout, extra_horizons=extra)


def member_cross_section(
    features: DataFrame, changes: DataFrame, constituents: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Feature rows whose ticker is an index member that day and whose
    ``required`` columns are all non-NULL."""
    rows = features
    for c in required:
        rows = rows.filter(F.col(c).isNotNull())
    return member_rows(rows, build_membership(changes, constituents))


def rank_cross_section(
    rows: DataFrame,
    signal: str,
    groups: Sequence[str] = ("date",),
    buckets: int = 10,
    min_names: int = MIN_NAMES,
    bucket_col: str = "decile",
) -> DataFrame:
    """Bucket and percent rank of ``signal`` within each group.

    Groups with fewer than ``min_names`` rows are dropped. Buckets follow
    ``ntile``: n rows in consecutive groups ordered by signal then ticker, the
    first n mod k groups one row larger. ``pct_rank`` = (r - 1) / (n - 1) with
    r one plus the number of smaller signals.
    """
    grp = Window.partitionBy(*groups)
    ordered = grp.orderBy(F.col(signal), F.col("ticker"))
    by_value = grp.orderBy(F.col(signal))
    sized = rows.withColumn("_n", F.count(F.lit(1)).over(grp)).filter(F.col("_n") >= min_names)
    return sized.withColumn(bucket_col, F.ntile(buckets).over(ordered)).withColumn(
        "pct_rank", F.percent_rank().over(by_value)
    )


def cross_sectional_ranks(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signal: str = "mom_12_1",
) -> DataFrame:
    features = signal_panel(prices, sessions, holdout=None)
    rows = member_cross_section(features.select("ticker", "date", signal), changes, constituents, [signal])
    return rank_cross_section(rows, signal).select(
        "ticker", "date", F.col(signal).alias("signal"), "decile", "pct_rank"
    )


def spreads_from_ranked(ranked: DataFrame, fwd: str, groups: Sequence[str] = ("date",)) -> DataFrame:
    """Per group: cross-section size, mean forward return of the top and the
    bottom decile, their difference and the count of missing forward returns."""
    top = F.avg(F.when(F.col("decile") == 10, F.col(fwd)))
    bottom = F.avg(F.when(F.col("decile") == 1, F.col(fwd)))
    return (
        ranked.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            top.alias("top_mean"),
            bottom.alias("bottom_mean"),
            F.count_if(F.col(fwd).isNull()).alias("missing_fwd"),
        )
        .withColumn("spread", F.col("top_mean") - F.col("bottom_mean"))
    )


def ranked_panel(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signal: str,
    horizon: int,
    holdout: str | None,
) -> DataFrame:
    """Members with a signal, ranked per date, carrying ``fwd`` (the forward
    return over ``horizon``)."""
    features = signal_panel(prices, sessions, holdout, horizon)
    rows = member_cross_section(
        features.select("ticker", "date", signal, F.col(f"fwd_{horizon}").alias("fwd")),
        changes,
        constituents,
        [signal],
    )
    return rank_cross_section(rows, signal)


def decile_spread(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signal: str = "mom_12_1",
    horizon: int = 21,
    holdout: str = "2023-01-01",
) -> DataFrame:
    ranked = ranked_panel(prices, sessions, changes, constituents, signal, horizon, holdout)
    return spreads_from_ranked(ranked, "fwd").select(
        "date", "n_names", "top_mean", "bottom_mean", "spread", "missing_fwd"
    )


def spread_summary(spreads: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """n_dates, mean, median (mean of the two middle values when even) and the
    share of positive spreads, over non-NULL spreads."""
    valid = spreads.filter(F.col("spread").isNotNull())
    aggs = (
        F.count(F.lit(1)).alias("n_dates"),
        F.avg("spread").alias("mean_spread"),
        F.median("spread").alias("median_spread"),
        F.avg(F.when(F.col("spread") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
    )
    if groups:
        return valid.groupBy(*groups).agg(*aggs)
    return valid.agg(*aggs)


def spread_stats(spreads: DataFrame) -> DataFrame:
    return spread_summary(spreads)


def newey_west(spreads: DataFrame, lag: int) -> DataFrame:
    """Newey-West t of the mean spread with Bartlett weights up to ``lag``.

    g[j] = sum_i (x[i] - m)(x[i-j] - m) / T over consecutive non-NULL spreads;
    se = sqrt((g[0] + 2 sum_j (1 - j/(L+1)) g[j]) / T); t = m / se.
    """
    x = spreads.filter(F.col("spread").isNotNull()).select("date", "spread")
    stats = x.agg(F.count(F.lit(1)).alias("T"), F.avg("spread").alias("m"))
    dev = x.crossJoin(F.broadcast(stats)).select("date", (F.col("spread") - F.col("m")).alias("_d"))
    in_order = Window.orderBy("date")
    products = dev.select(
        (F.col("_d") * F.col("_d")).alias("_g0"),
        *((F.col("_d") * F.lag("_d", j).over(in_order)).alias(f"_g{j}") for j in range(1, lag + 1)),
    )
    sums = products.agg(*(F.sum(f"_g{j}").alias(f"_g{j}") for j in range(lag + 1)))
    t_ = F.col("T").cast("double")
    weighted = F.col("_g0")
    for j in range(1, lag + 1):
        weight = 1.0 - j / (lag + 1.0)
        weighted = weighted + 2.0 * weight * F.coalesce(F.col(f"_g{j}"), F.lit(0.0))
    # T is 0 when there are no spreads: try_divide gives NULL instead of failing
    se = F.sqrt(F.try_divide(F.try_divide(weighted, t_), t_))
    ok = (F.col("T") > lag) & (se != 0)
    return stats.crossJoin(sums).select(
        F.col("T").cast("long").alias("n"),
        F.col("m").alias("mean"),
        F.when(ok, se).alias("se"),
        F.when(ok, F.col("m") / se).alias("nw_t"),
        F.lit(lag).cast("int").alias("lag"),
    )


def yearly_stability(spreads: DataFrame) -> DataFrame:
    with_year = spreads.withColumn("year", F.year("date"))
    return spread_summary(with_year, ["year"]).select(
        "year", "n_dates", "mean_spread", "median_spread", "hit_rate"
    )


def sector_of_ticker(constituents: DataFrame) -> DataFrame:
    """(ticker, gics_sector): today's sector, the least when a ticker has two."""
    snap = latest_pull(constituents).filter(F.col("ticker").isNotNull())
    return snap.groupBy("ticker").agg(F.min("gics_sector").alias("gics_sector")).filter(
        F.col("gics_sector").isNotNull()
    )


def sector_spread(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signal: str = "mom_12_1",
    horizon: int = 21,
    holdout: str = "2023-01-01",
) -> DataFrame:
    features = signal_panel(prices, sessions, holdout, horizon)
    rows = member_cross_section(
        features.select("ticker", "date", signal, F.col(f"fwd_{horizon}").alias("fwd")),
        changes,
        constituents,
        [signal],
    ).join(sector_of_ticker(constituents), "ticker", "inner")
    ranked = rank_cross_section(rows, signal, groups=("gics_sector", "date"))
    spreads = spreads_from_ranked(ranked, "fwd", groups=("gics_sector", "date"))
    return spread_summary(spreads, ["gics_sector"]).select(
        "gics_sector", "n_dates", "mean_spread", "median_spread", "hit_rate"
    )


def walk_forward(
    spreads: DataFrame, sessions: DataFrame, horizon: int = 21, train_years: int = 5
) -> DataFrame:
    """Spread statistics on the ``train_years`` years before each test year,
    less the last ``horizon`` sessions before the test year starts."""
    cal = session_index(sessions)
    valid = spreads.filter(F.col("spread").isNotNull()).select(
        "date", "spread", F.year("date").alias("year")
    )
    valid = valid.join(F.broadcast(cal.withColumnRenamed("session_date", "date")), "date", "left")
    years = valid.select("year").distinct()
    first_session = cal.groupBy(F.year("session_date").alias("year")).agg(F.min("sid").alias("first_sid"))
    tests = (
        years.join(years.select((F.col("year") + train_years).alias("year")), "year", "left_semi")
        .join(first_session, "year", "left")
        .withColumnRenamed("year", "test_year")
    )
    train_rows = valid.join(
        F.broadcast(tests),
        (F.col("year") >= F.col("test_year") - train_years)
        & (F.col("year") <= F.col("test_year") - 1)
        & (F.col("first_sid").isNull() | F.col("sid").isNull() | (F.col("sid") < F.col("first_sid") - horizon)),
        "inner",
    )
    hit = F.avg(F.when(F.col("spread") > 0, 1.0).otherwise(0.0))
    train = train_rows.groupBy("test_year").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("spread").alias("train_mean"), hit.alias("train_hit")
    )
    test = (
        valid.join(F.broadcast(tests.select(F.col("test_year").alias("year"))), "year", "left_semi")
        .groupBy(F.col("year").alias("test_year"))
        .agg(F.count(F.lit(1)).alias("n_test"), F.avg("spread").alias("test_mean"), hit.alias("test_hit"))
    )
    return (
        tests.select("test_year")
        .join(train, "test_year", "left")
        .join(test, "test_year", "left")
        .select(
            F.col("test_year").cast("int").alias("test_year"),
            F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
            "train_mean",
            "train_hit",
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
            "test_mean",
            "test_hit",
        )
    )


def percent_ranks(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signals: Sequence[str],
    holdout: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per date, the percent rank of each of ``signals`` (under its name) among the
    members holding every one of them, with the feature columns ``carry``."""
    features = signal_panel(prices, sessions, holdout)
    rows = member_cross_section(features.select("ticker", "date", *carry, *signals), changes, constituents, signals)
    grp = Window.partitionBy("date")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(grp)).filter(F.col("_n") >= MIN_NAMES)
    ranks = (F.percent_rank().over(grp.orderBy(F.col(name))).alias(name) for name in signals)
    return rows.select("ticker", "date", *carry, *ranks)


def combine_signals(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    weights: dict[str, float] | None = None,
    holdout: str = "2023-01-01",
) -> DataFrame:
    """Weighted mean of per-date percent ranks among members holding every signal."""
    weights = weights or {"mom_12_1": 0.5, "rev_5": 0.5}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("signal weights must be positive")
    ranks = percent_ranks(prices, sessions, changes, constituents, list(weights), holdout)
    combined = sum(F.lit(float(w)) * F.col(name) for name, w in weights.items())
    return ranks.select("ticker", "date", (combined / F.lit(float(sum(weights.values())))).alias("combined"))


def conditional_double_sort(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    control: str = "vol_20",
    test: str = "mom_12_1",
    a: int = 5,
    b: int = 5,
    holdout: str = "2023-01-01",
) -> DataFrame:
    """Bucket members by ``control`` into ``a`` groups, then by ``test`` into
    ``b`` groups within each control bucket."""
    features = signal_panel(prices, sessions, holdout)
    rows = member_cross_section(
        features.select("ticker", "date", control, test), changes, constituents, [control, test]
    )
    grp = Window.partitionBy("date")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(grp)).filter(F.col("_n") >= a * b)
    rows = rows.withColumn("bucket_a", F.ntile(a).over(grp.orderBy(F.col(control), F.col("ticker"))))
    inner = Window.partitionBy("date", "bucket_a").orderBy(F.col(test), F.col("ticker"))
    return rows.select(
        "ticker", "date", F.col("bucket_a").cast("int"), F.ntile(b).over(inner).cast("int").alias("bucket_b")
    )


PLACEBO_SCHEMA = "month date, shuffle int, spread_sum double, spreads long"


def _placebo_sums(k: int, seed: int, chunk: int = 50):
    """Shuffles for the dates of one calendar month, in numpy.

    Each shuffle of a date draws a uniformly random ordering of its names, so
    the top and bottom deciles become random disjoint subsets of the sizes the
    real ranking gives them. The month's spreads are summed per shuffle, so
    only ``k`` rows per month leave Python. Every date has its own random
    stream, so results do not depend on how dates are grouped.
    """
    import warnings

    import numpy as np
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(k)
        count = np.zeros(k, dtype="int64")
        for day, part in pdf.groupby("date", sort=True):
            fwd = part["fwd"].to_numpy(dtype="float64", na_value=np.nan)
            n = len(fwd)
            q, r = divmod(n, 10)
            n_top, n_bottom = q, q + (1 if r > 0 else 0)
            rng = np.random.default_rng([seed, day.toordinal()])
            spreads = []
            for lo in range(0, k, chunk):
                m = min(chunk, k - lo)
                order = rng.permuted(np.broadcast_to(np.arange(n), (m, n)), axis=1)
                with warnings.catch_warnings(), np.errstate(invalid="ignore"):
                    warnings.simplefilter("ignore", RuntimeWarning)
                    top = np.nanmean(fwd[order[:, n - n_top:]], axis=1) if n_top else np.full(m, np.nan)
                    bottom = np.nanmean(fwd[order[:, :n_bottom]], axis=1)
                spreads.append(top - bottom)
            spread = np.concatenate(spreads)
            ok = ~np.isnan(spread)
            total[ok] += spread[ok]
            count += ok
        month = pdf["month"].iloc[0]
        return pd.DataFrame(
            {"month": month, "shuffle": np.arange(k, dtype="int32"), "spread_sum": total, "spreads": count}
        )

    return run


def placebo_test(ranked: DataFrame, k: int = 1000, seed: int = 20240101) -> DataFrame:
    """How often a within-date shuffle of the signal gives a mean spread at
    least as extreme as the real one.

    ``ranked`` is the ranked cross-section (date, decile, fwd). Dates are
    grouped by calendar month, so a group is bounded by about 23 sessions
    times the index size; each group returns per-shuffle sums, and the mean
    over all dates per shuffle is an ordinary Spark aggregate.
    """
    actual = spread_summary(spreads_from_ranked(ranked, "fwd")).select(
        F.col("mean_spread").alias("actual_mean")
    )
    months = ranked.select("date", "fwd").withColumn("month", F.trunc("date", "month"))
    # The input is small but the work per row is k-fold: spread the months over
    # every core explicitly, since adaptive execution would otherwise merge the
    # small shuffle partitions into a few tasks.
    slots = max(ranked.sparkSession.sparkContext.defaultParallelism, 1)
    sums = months.repartition(slots, "month").groupBy("month").applyInPandas(
        _placebo_sums(k, seed), PLACEBO_SCHEMA
    )
    means = sums.groupBy("shuffle").agg(F.try_divide(F.sum("spread_sum"), F.sum("spreads")).alias("m"))
    extreme = means.crossJoin(F.broadcast(actual)).agg(
        F.count_if(F.abs(F.col("m")) >= F.abs(F.col("actual_mean"))).alias("_hits")
    )
    return actual.crossJoin(extreme).select(
        "actual_mean",
        F.lit(k).cast("int").alias("k"),
        F.when(F.col("actual_mean").isNotNull(), (F.col("_hits") + 1) / F.lit(float(k + 1))).alias("p_value"),
    )


def benchmark_buy_and_hold(
    prices: DataFrame,
    sessions: DataFrame,
    ticker: str = "XQBMK",
    date_from: str = "0001-01-01",
    holdout: str = "2023-01-01",
) -> DataFrame:
    """Equity curve p / p0 and its drawdown for one ticker over [from, holdout).

    The ticker filter reaches the scan; the series is one ticker's panel,
    bounded by the calendar, so the running maximum needs no partitioning.
    """
    panel = price_panel(prices.filter(F.col("ticker") == ticker), sessions, holdout=holdout)
    span = panel.filter(F.col("date") >= F.lit(date_from).cast("date"))
    in_order = Window.orderBy("date")
    first_p = F.first("p", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    started = span.select("date", "p", first_p.alias("_p0")).filter(F.col("_p0").isNotNull())
    equity = started.select("date", (F.col("p") / F.col("_p0")).alias("equity"))
    peak = F.max("equity").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return equity.select("date", "equity", (F.col("equity") / peak - 1.0).alias("drawdown"))


def portfolio_returns(
    ranked: DataFrame,
    sessions: DataFrame,
    bench_fwd: DataFrame,
    horizon: int = 21,
    holdout: str = "2023-01-01",
    cost: float = 0.001,
) -> DataFrame:
    """Equal-weight top-decile portfolio rebalanced every ``horizon`` sessions.

    ``ranked`` holds (ticker, date, decile, fwd) for the formation dates;
    ``bench_fwd`` holds (date, fwd) of the benchmark. Rebalance dates are the
    first ranked date and every ``horizon``-th session after it that has
    deciles; turnover compares weights with the previous rebalance through a
    full outer join; equity compounds net returns. The per-rebalance table is
    bounded by the calendar.
    """
    cal = session_index(sessions)
    ranked_dates = ranked.select("date").distinct()
    d0 = ranked_dates.agg(F.min("date").alias("_d0"))
    sid0 = cal.join(d0, cal.session_date == d0._d0).select(F.col("sid").alias("_sid0"))
    candidates = (
        cal.crossJoin(F.broadcast(sid0))
        .filter(
            (F.col("sid") >= F.col("_sid0"))
            & (((F.col("sid") - F.col("_sid0")) % horizon) == 0)
            & (F.col("session_date") < F.lit(holdout).cast("date"))
        )
        .select(F.col("session_date").alias("date"))
        .join(ranked_dates, "date", "left_semi")
    )
    rebal = candidates.withColumn("k", F.row_number().over(Window.orderBy("date")))
    holdings = ranked.filter(F.col("decile") == 10).join(F.broadcast(rebal), "date", "inner")
    sized = holdings.withColumn("w", 1.0 / F.count(F.lit(1)).over(Window.partitionBy("k")))
    new = sized.select("k", "ticker", "w")
    old = sized.select((F.col("k") + 1).alias("k"), "ticker", F.col("w").alias("w_prev"))
    turnover = (
        new.join(old, ["k", "ticker"], "full_outer")
        .groupBy("k")
        .agg(F.sum(F.abs(F.coalesce("w", F.lit(0.0)) - F.coalesce("w_prev", F.lit(0.0)))).alias("turnover"))
    )
    gross = sized.groupBy("k").agg(F.count(F.lit(1)).alias("n_names"), F.avg("fwd").alias("gross"))
    in_order = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    table = (
        rebal.join(gross, "k", "inner")
        .join(turnover, "k", "left")
        .join(bench_fwd.select("date", F.col("fwd").alias("bench_ret")), "date", "left")
        .withColumn("net", F.col("gross") - cost * F.col("turnover"))
    )
    return table.select(
        "date",
        F.col("n_names").cast("long"),
        "gross",
        "turnover",
        "net",
        F.product(1.0 + F.coalesce("net", F.lit(0.0))).over(in_order).alias("equity"),
        "bench_ret",
        F.product(1.0 + F.coalesce("bench_ret", F.lit(0.0))).over(in_order).alias("bench_equity"),
    )


def turnover_by_decile(ranked: DataFrame) -> DataFrame:
    """Average share of a decile's names that were not in the same decile on
    the previous formation date (consecutive ranked dates).

    Dates are numbered in a single partition (one row per date, bounded by
    the calendar); memberships are compared through an equi-join on
    (decile, ticker, previous date number), so no per-date group is collected.
    """
    dates = ranked.select("date").distinct().withColumn("_d", F.row_number().over(Window.orderBy("date")))
    members = ranked.select("date", "decile", "ticker").join(F.broadcast(dates), "date")
    before = members.select(
        (F.col("_d") + 1).alias("_d"), "decile", "ticker", F.lit(1).alias("_held")
    )
    joined = members.filter(F.col("_d") > 1).join(before, ["_d", "decile", "ticker"], "left")
    per_date = joined.groupBy("date", "decile").agg(
        (1.0 - F.count("_held") / F.count(F.lit(1))).alias("_new_share")
    )
    return per_date.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_dates"), F.avg("_new_share").alias("avg_turnover")
    ).select(F.col("decile").cast("int"), F.col("n_dates").cast("long"), "avg_turnover")


def sector_neutral_spread(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    signal: str = "mom_12_1",
    horizon: int = 21,
    holdout: str = "2023-01-01",
) -> DataFrame:
    """Decile spread of the signal demeaned within sector on each date.

    Subtracting the sector's mean signal among that day's members removes
    sector bets, so the spread measures selection within sectors. Members
    without a sector in today's list are left out; deciles and spreads follow
    :func:`decile_spread`.
    """
    features = signal_panel(prices, sessions, holdout, horizon)
    rows = member_cross_section(
        features.select("ticker", "date", signal, F.col(f"fwd_{horizon}").alias("fwd")),
        changes,
        constituents,
        [signal],
    ).join(sector_of_ticker(constituents), "ticker", "inner")
    demeaned = rows.withColumn(
        "_neutral", F.col(signal) - F.avg(signal).over(Window.partitionBy("date", "gics_sector"))
    )
    ranked = rank_cross_section(demeaned, "_neutral")
    return spreads_from_ranked(ranked, "fwd").select(
        "date", "n_names", "top_mean", "bottom_mean", "spread", "missing_fwd"
    )
