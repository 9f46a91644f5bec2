"""Research statistics against brute-force versions on small built inputs."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickwise.operators import features, research
from tickwise.schemas import PRICE_PULLS

D = dt.date


def _sessions(spark, n, start=D(2020, 1, 1)):
    days = [start + dt.timedelta(days=i) for i in range(n)]
    return spark.createDataFrame([(d, "X", False) for d in days], "session_date date, exchange string, early_close boolean"), days


def test_newey_west_matches_numpy(spark):
    rng = random.Random(3)
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    xs = [rng.gauss(0.01, 0.05) for _ in days]
    xs[7] = None  # a date without a spread is skipped
    df = spark.createDataFrame(list(zip(days, xs)), "date date, spread double")
    lag = 4
    got = research.newey_west(df, lag).first()
    x = np.array([v for v in xs if v is not None])
    T, m = len(x), x.mean()
    d = x - m
    g = [np.sum(d[j:] * d[: T - j]) / T for j in range(lag + 1)]
    var = g[0] + 2 * sum((1 - j / (lag + 1)) * g[j] for j in range(1, lag + 1))
    se = math.sqrt(var / T)
    assert got.n == T and math.isclose(got.mean, m) and math.isclose(got.se, se) and math.isclose(got.nw_t, m / se)


def test_spread_stats_median_even(spark):
    df = spark.createDataFrame([(D(2020, 1, i), v) for i, v in enumerate([0.1, -0.2, 0.3, 0.5], 1)], "date date, spread double")
    r = research.spread_stats(df).first()
    assert r.n_dates == 4 and math.isclose(r.median_spread, 0.2) and r.hit_rate == 0.75


def test_deciles_follow_ntile_rule(spark):
    rows = [("T%02d" % i, D(2020, 1, 1), float(i % 7)) for i in range(23)]
    df = spark.createDataFrame(rows, "ticker string, date date, s double")
    got = {r.ticker: (r.decile, r.pct_rank) for r in research.rank_cross_section(df, "s").collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    n = len(order)
    q, rem = divmod(n, 10)
    sizes = [q + 1 if k < rem else q for k in range(10)]
    expected_decile = [k + 1 for k, size in enumerate(sizes) for _ in range(size)]
    for pos, (t, _, s) in enumerate(order):
        smaller = sum(1 for r in rows if r[2] < s)
        assert got[t] == (expected_decile[pos], smaller / (n - 1))
    few = spark.createDataFrame(rows[:9], "ticker string, date date, s double")
    assert research.rank_cross_section(few, "s").count() == 0


def test_placebo_detects_planted_signal_only(spark):
    rng = random.Random(11)
    rows = []
    for day in range(40):
        d = D(2020, 1, 1) + dt.timedelta(days=day)
        for i in range(30):
            fwd = rng.gauss(0, 0.02)
            rows.append((f"T{i}", d, i // 3 + 1, fwd + (0.05 if i >= 27 else 0.0)))
    ranked = spark.createDataFrame(rows, "ticker string, date date, decile int, fwd double")
    planted = research.placebo_test(ranked, k=200).first()
    assert planted.p_value < 0.05
    noise = ranked.withColumn("fwd", F.randn(5) * 0.02)
    assert research.placebo_test(noise, k=200).first().p_value > 0.05


def _prices(spark, closes, ticker="AAA", start=D(2020, 1, 1)):
    rows = [("yf", "p1", None, "f", ticker, ticker, start + dt.timedelta(days=i), c, c, c, c, c, 100 + i)
            for i, c in enumerate(closes) if c is not None]
    return spark.createDataFrame(rows, PRICE_PULLS)


def test_features_never_look_ahead(spark):
    sessions, days = _sessions(spark, 400)
    closes = [100 * (1.001 ** i) * (1 + 0.01 * math.sin(i)) for i in range(400)]
    a = features.gold_features(_prices(spark, closes), sessions, holdout=None)
    changed = closes[:300] + [c * 3 for c in closes[300:]]
    b = features.gold_features(_prices(spark, changed), sessions, holdout=None)
    trailing = [c for c in a.columns if not c.startswith("fwd_") and c not in ("ticker", "date")]
    cut = days[299]
    left = {r.date: r for r in a.filter(F.col("date") <= cut).select("date", *trailing).collect()}
    right = {r.date: r for r in b.filter(F.col("date") <= cut).select("date", *trailing).collect()}
    assert left == right


def test_gaps_count_as_sessions_and_fill(spark):
    sessions, days = _sessions(spark, 10)
    closes = [10.0, 11.0, None, None, 12.1, 13.0, 13.0, 13.0, 13.0, 13.0]
    panel = features.trailing_returns(_prices(spark, closes), sessions).orderBy("date").collect()
    assert len(panel) == 10
    assert panel[2].ret_1 == 0.0 and math.isclose(panel[4].ret_1, 0.1) and math.isclose(panel[5].ret_5, 13.0 / 10.0 - 1)


def test_statistics_of_no_spreads(spark):
    empty = spark.createDataFrame([], "date date, spread double")
    nw = research.newey_west(empty, 4).first()
    assert nw.n == 0 and nw.mean is None and nw.se is None and nw.nw_t is None
    st = research.spread_stats(empty).first()
    assert st.n_dates == 0 and st.mean_spread is None and st.hit_rate is None


def test_walk_forward_brute_force(spark):
    sessions, days = _sessions(spark, 3000, start=D(2010, 1, 1))
    rng = random.Random(9)
    rows = [(d, rng.gauss(0, 1) if rng.random() > 0.1 else None) for d in days if d.weekday() < 5 and rng.random() < 0.8]
    spreads = spark.createDataFrame(rows, "date date, spread double")
    h, train = 21, 3
    got = {r.test_year: r for r in research.walk_forward(spreads, sessions, h, train).collect()}
    valid = [(d, x) for d, x in rows if x is not None]
    years = {d.year for d, _ in valid}
    sid = {d: i for i, d in enumerate(days, 1)}
    for y in sorted(years):
        if y - train not in years:
            assert y not in got
            continue
        first = min(sid[d] for d in days if d.year == y)
        tr = [x for d, x in valid if y - train <= d.year <= y - 1 and sid[d] < first - h]
        te = [x for d, x in valid if d.year == y]
        r = got[y]
        assert r.n_train == len(tr) and math.isclose(r.train_mean, sum(tr) / len(tr))
        assert math.isclose(r.train_hit, sum(1 for x in tr if x > 0) / len(tr))
        assert r.n_test == len(te) and math.isclose(r.test_mean, sum(te) / len(te))


def test_grouped_spreads_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for sector in ("A", "B"):
        for day in range(3):
            n = rng.randint(8, 27)
            for i in range(n):
                fwd = None if rng.random() < 0.15 else rng.gauss(0, 0.1)
                rows.append((f"{sector}{i:02d}", D(2020, 1, 1 + day), sector, rng.gauss(0, 1), fwd))
    df = spark.createDataFrame(rows, "ticker string, date date, gics_sector string, s double, fwd double")
    ranked = research.rank_cross_section(df, "s", groups=("gics_sector", "date"))
    got = {(r.gics_sector, r.date): r for r in research.spreads_from_ranked(ranked, "fwd", ("gics_sector", "date")).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[1]), []).append(r)
    for key, members in groups.items():
        if len(members) < 10:
            assert key not in got
            continue
        ordered = sorted(members, key=lambda r: (r[3], r[0]))
        q, rem = divmod(len(ordered), 10)
        bottom = ordered[: q + (1 if rem else 0)]
        top = ordered[len(ordered) - q:]

        def mean(xs):
            xs = [x[4] for x in xs if x[4] is not None]
            return sum(xs) / len(xs) if xs else None

        r = got[key]
        assert r.n_names == len(members) and r.missing_fwd == sum(1 for m in members if m[4] is None)
        for a, b in ((r.top_mean, mean(top)), (r.bottom_mean, mean(bottom))):
            assert (a is None and b is None) or math.isclose(a, b)


def test_placebo_without_spreads_has_no_p_value(spark):
    none = spark.createDataFrame([], "date date, decile int, fwd double")
    assert research.placebo_test(none, k=20).first().p_value is None
