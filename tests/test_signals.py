"""Screened and learned signals next to plain versions, on a made-up market."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.market import write_market
from tickwise import jobs
from tickwise.operators import research, signals


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_market(spark, str(tmp_path_factory.mktemp("market")))


def test_the_screen_repeats_the_test_of_each_signal(spark, market):
    screen = {(r.signal, r.horizon): r for r in jobs.signal_screen(spark, market).collect()}
    assert len(screen) == 33
    for signal, horizon in (("mom_12_1", 21), ("rev_5", 1), ("avg_volume_20", 5)):
        row = screen[signal, horizon]
        spreads = jobs.decile_spread(spark, market, signal, horizon)
        one = research.newey_west(spreads, horizon - 1).first()
        assert (row.n_dates, row.mean_spread, row.nw_t) == pytest.approx((one.n, one.mean, one.nw_t))
        assert row.p_value == pytest.approx(2 * NormalDist().cdf(-abs(one.nw_t)), abs=1e-12)


def test_corrected_p_values(spark):
    t = {"a": 3.0, "b": -2.5, "c": 2.4, "d": 0.1, "e": None}
    tests = spark.createDataFrame([(name, 1, x) for name, x in t.items()], "signal string, horizon int, nw_t double")
    rows = {r.signal: r for r in signals.with_p_values(tests).collect()}
    p = {name: 2 * NormalDist().cdf(-abs(x)) for name, x in t.items() if x is not None}
    # the third would be less than the second without the running maximum
    expected = {"a": 4 * p["a"], "b": 3 * p["b"], "c": max(3 * p["b"], 2 * p["c"]), "d": p["d"]}
    assert {name: rows[name].p_adjusted for name in expected} == pytest.approx(expected)
    assert rows["e"].p_value is None and rows["e"].p_adjusted is None


def test_a_signal_without_spreads_is_in_the_screen(spark):
    none = spark.createDataFrame([], "signal string, horizon int, date date, spread double")
    rows = signals.signal_screen(none, ("x",)).collect()
    assert [(r.horizon, r.n_dates, r.nw_t, r.p_adjusted) for r in rows] == [(h, 0, None, None) for h in (1, 5, 21)]


def test_weights_are_least_squares_of_what_was_known(spark, market):
    got = jobs.learned_signal(spark, market).toPandas().set_index("test_year")
    prices, sessions, changes, listed = (
        spark.read.parquet(f"{market}/{t}.parquet") for t in ("price_pulls", "sessions", "index_changes", "index_constituents")
    )
    rows = signals.ranked_signals(prices, sessions, changes, listed).toPandas()
    days = sorted(r.session_date for r in sessions.collect())
    place = {day: i for i, day in enumerate(days)}
    assert set(got.index) == {2017, 2018, 2019, 2020, 2021, 2022}
    names = list(signals.LEARNED)
    for year in (2017, 2020):
        first = min(i for i, day in enumerate(days) if day.year == year)
        past = rows[rows["target"].notna() & (rows["date"].map(place) + 21 < first)]
        x = np.column_stack([np.ones(len(past)), past[names]])
        weights = np.linalg.lstsq(x, past["target"].to_numpy(), rcond=None)[0][1:]
        assert got.loc[year, "n_train"] == len(past)
        assert got.loc[year, [f"w_{n}" for n in names]].tolist() == pytest.approx(weights.tolist(), rel=1e-6)
        now = rows[pd.to_datetime(rows["date"]).dt.year == year].copy()
        now["score"] = now[names] @ weights
        spreads = []
        for _, day in now.groupby("date"):
            fwd = [part["fwd"].mean() for part in np.array_split(day.sort_values(["score", "ticker"]), 10)]
            spreads.append(fwd[-1] - fwd[0])
        spreads = pd.Series(spreads).dropna()
        assert got.loc[year, ["n_dates", "mean_spread", "hit_rate"]].tolist() == pytest.approx(
            [len(spreads), spreads.mean(), (spreads > 0).mean()]
        )


def test_years_without_settled_weights_are_left_out(spark):
    """All ranks are the same in every row, so that no weights follow from them."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(500)]
    sessions = spark.createDataFrame([(day,) for day in days], "session_date date")
    rows = [(f"T{i}", day, *[i / 11] * 4, 0.1 * i, 0.1 * i - 0.55) for day in days[::50] for i in range(12)]
    ranked = spark.createDataFrame(rows, f"ticker string, date date, {', '.join(f'{s} double' for s in signals.LEARNED)}, fwd double, target double")
    assert signals.learned_signal(ranked, sessions).count() == 0
    apart = ranked.withColumns({name: F.rand(i) for i, name in enumerate(signals.LEARNED)})
    assert [r.test_year for r in signals.learned_signal(apart, sessions).collect()] == [2021]
