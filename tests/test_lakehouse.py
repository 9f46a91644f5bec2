"""Refreshing all tables at once, and the gold table pull by pull, on made-up bars."""

import datetime as dt

import pytest

from tickwise.operators.features import gold_features
from tickwise.operators.membership import sector_history
from tickwise.plans import gold, tables
from tickwise.schemas import ACTION_PULLS, INDEX_CONSTITUENTS, PRICE_PULLS, SESSIONS
from tickwise.sources.landing import current_version, read_published

DAY = dt.date(2022, 1, 3)
NAMES = ["bronze_prices", "dq_results", "gold_features", "silver_actions", "silver_bars"]


def bar(pull, ticker, day, close):
    when = dt.datetime(2022, 6, 1)
    return ("v", pull, when, f"{ticker}.parquet", ticker, ticker, DAY + dt.timedelta(day), *[float(close)] * 5, 100)


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame([(DAY + dt.timedelta(i), "X", False) for i in range(500)], SESSIONS)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [bar("p1", t, i, 10 + i % 7) for t in ("AAA", "BBB", "CCC") for i in range(30)]
    rows += [bar("p2", "AAA", i, 10 + i % 7) for i in range(25, 32)]  # two new sessions
    rows += [bar("p2", "BBB", 29, 10 + 29 % 7)]  # nothing new
    rows += [bar("p3", "CCC", 5, 99), bar("p3", "CCC", 33, 12)]  # one restated, then four with a gap
    rows += [bar("p3", "NEW", 400, 5)]  # in the holdout
    return spark.createDataFrame(rows, PRICE_PULLS)


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame([("v", "p1", dt.datetime(2022, 6, 1), "f", "AAA", "AAA", DAY, "dividend", 1.0)], ACTION_PULLS)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_reports_and_repeats(spark, scratch, prices, actions, sessions):
    at = "2026-09-21T00:00:00Z"
    report = {r.table_name: tuple(r)[1:] for r in tables.refresh_lakehouse(prices, actions, sessions, scratch, at).collect()}
    last = dt.timedelta
    assert report == {
        "bronze_prices": (101, 4, DAY, DAY + last(400)),
        "silver_bars": (94, 4, DAY, DAY + last(400)),
        "silver_actions": (1, 1, DAY, DAY),
        "dq_results": (8, None, None, None),
        "gold_features": (96, 3, DAY, DAY + last(33)),
    }
    first = {name: read_published(spark, scratch, table=name) for name in NAMES}
    assert first["dq_results"].select("pull_id").distinct().collect() == [("p3",)]
    tables.refresh_lakehouse(prices, actions, sessions, scratch, at)
    assert all(same(first[name], read_published(spark, scratch, table=name)) for name in NAMES)


def test_failed_refresh_leaves_all_tables(spark, scratch, prices, actions, sessions, monkeypatch):
    at = "2026-09-21T00:00:00Z"
    tables.refresh_lakehouse(prices.where("pull_id = 'p1'"), actions, sessions, scratch, at)
    version = current_version(spark, scratch)
    monkeypatch.setattr(tables, "gold_features", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.refresh_lakehouse(prices, actions, sessions, scratch, at)
    assert current_version(spark, scratch) == version
    assert read_published(spark, scratch, table="silver_bars").count() == 90


def test_gold_follows_the_pulls(spark, scratch, prices, sessions, monkeypatch):
    computed = []

    def watched(rows, *args, **kwargs):
        computed.append({r.ticker for r in rows.select("ticker").distinct().collect()})
        return gold_features(rows, *args, **kwargs)

    monkeypatch.setattr(gold, "gold_features", watched)
    until = lambda pull: prices.where(f"pull_id <= '{pull}'")
    second = gold.update_gold_features(until("p2"), sessions, scratch).collect()
    assert [tuple(r) for r in second] == [("AAA", DAY + dt.timedelta(30), DAY + dt.timedelta(31), 2, 2)]
    third = gold.update_gold_features(prices, sessions, scratch).collect()
    assert [tuple(r) for r in third] == [("CCC", DAY + dt.timedelta(5), DAY + dt.timedelta(33), 5, 4)]
    assert computed == [{"AAA", "BBB", "CCC"}, {"AAA"}, {"CCC"}]
    table = read_published(spark, scratch, table="gold_features")
    assert same(table, gold_features(prices, sessions))
    version = current_version(spark, scratch)
    assert gold.update_gold_features(prices, sessions, scratch).isEmpty() and current_version(spark, scratch) == version
    # all pulls at once give the same table
    gold.update_gold_features(prices, sessions, f"{scratch}/once", since="p2")
    assert same(table, read_published(spark, f"{scratch}/once", table="gold_features"))


def test_sector_history(spark):
    def listed(month, ticker, sector, pull="p"):
        return ("v", f"{pull}{month}", dt.datetime(2024, 1, 1), dt.date(2024, month, 1), ticker, "x", sector, "s", "", "", "", "")

    rows = [listed(m, "KEPT", "Energy") for m in (1, 2, 4, 5)]
    rows += [listed(m, "LEFT", "Energy") for m in (1, 2, 5)]
    rows += [listed(m, "MOVED", s) for m, s in ((1, "Energy"), (2, "Tech"), (4, "Energy"), (5, "Energy"))]
    rows += [listed(5, "TWICE", "B"), listed(5, "TWICE", "A"), listed(4, None, "A"), listed(4, "OLDER", "A", pull="a")]
    got = sector_history(spark.createDataFrame(rows, INDEX_CONSTITUENTS)).collect()
    assert sorted((r.ticker, r.gics_sector, r.start_date.month, r.end_date and r.end_date.month) for r in got) == [
        ("KEPT", "Energy", 1, None), ("LEFT", "Energy", 1, 4), ("LEFT", "Energy", 5, None),
        ("MOVED", "Energy", 1, 2), ("MOVED", "Energy", 4, None), ("MOVED", "Tech", 2, 4), ("TWICE", "A", 5, None),
    ]


def test_rejected_bars_go_to_quarantine_with_their_reasons(spark, scratch):
    """Clean bars and quarantine together are the current bars."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(8)]
    at = dt.datetime(2024, 2, 1)

    def one(day, close, volume=5, low=None):
        return ("v", "p1", at, "f", "A", "A", day, close, close, close if low is None else low, close, close, volume)

    closes = [10.0, 30.0, 16.0, 11.0, float("nan"), -1.0, 40.0, 41.0]
    rows = [one(day, close) for day, close in zip(days, closes)]
    # deliberately corrupted, as are the closes of NaN and -1
    rows[3] = one(days[3], 11.0, volume=-1, low=12.0)
    prices = spark.createDataFrame(rows, PRICE_PULLS)
    sessions = spark.createDataFrame([(day, "X", False) for day in days if day != days[5]], SESSIONS)
    clean = tables.clean_bars(prices, sessions, scratch)
    # 40 is no spike: the price stays there
    assert sorted(r.close for r in clean.collect()) == [10.0, 16.0, 40.0, 41.0]
    assert {days.index(r.date): r.reasons for r in tables.quarantined_bars(spark, scratch).collect()} == {
        1: ["spike"],
        3: ["ohlc_order", "negative_volume"],
        4: ["null_price"],
        5: ["non_positive_price", "off_calendar"],
    }
    assert tables.clean_bars(prices.limit(0), sessions, scratch).count() == tables.quarantined_bars(spark, scratch).count() == 0
