"""Vendor download: flattening, actions, failures and the load plan."""

import datetime as dt

from tickwise.operators import loads

NAN = float("nan")
D = dt.date
DROP = (
    "drop_id string, batch_no int, symbol string, ts timestamp_ntz, open double, high double, low double, "
    "close double, adj_close double, volume double, dividends double, stock_splits double"
)
REQ = "drop_id string, batch_no int, ticker string, requested_symbol string, fetch_start date, fetch_end date"


def _drop(spark, symbols, days=3, **actions):
    """Priced rows of each symbol, the first day carrying its (dividend, split)."""
    rows = []
    for s in symbols:
        for i in range(days):
            paid = actions.get(s.replace("-", "_"), (0.0, 0.0)) if i == 0 else (0.0, 0.0)
            price = 50.0 + len(s) + i
            rows.append(("d1", 0, s, dt.datetime(2024, 1, 2 + i), price, price + 2, price - 2, price + 1, price, 10.0 * i, *paid))
    return spark.createDataFrame(rows, DROP)


def _req(spark, pairs):
    return spark.createDataFrame([("d1", 0, t, s, D(2024, 1, 1), D(2024, 1, 5)) for t, s in pairs], REQ)


def test_plan_incremental(spark):
    from tickwise.schemas import PRICE_PULLS

    prices = spark.createDataFrame(
        [("yf", "p1", None, "f", "AAA", "AAA", D(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
         ("yf", "p1", None, "f", "BBB", "BBB", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1)],
        PRICE_PULLS,
    )
    req = _req(spark, [("AAA", "AAA"), ("BBB", "BBB"), ("CCC", "CCC")])
    plan = {r.ticker: r.fetch_start for r in loads.plan_incremental(prices, req, "2004-01-01", "2024-01-04").collect()}
    assert plan == {"BBB": D(2023, 12, 26), "CCC": D(2004, 1, 1)}
    full = loads.plan_incremental(prices, req, "2004-01-01", "2024-01-04", "full").collect()
    assert {r.fetch_start for r in full} == {D(2004, 1, 1)} and len(full) == 3


def test_fetch_batches_one_big_group(spark):
    tickers = [f"T{i:05d}" for i in range(2345)]
    plan = spark.createDataFrame([(t, D(2004, 1, 1)) for t in tickers], "ticker string, fetch_start date")
    batches = sorted(loads.fetch_batches(plan.repartition(7), 100).collect(), key=lambda r: r.batch_no)
    assert [b.batch_no for b in batches] == list(range(24))
    assert [t for b in batches for t in b.tickers] == sorted(tickers)
    assert all(len(b.tickers) == 100 for b in batches[:-1]) and len(batches[-1].tickers) == 45


def test_rank_within_mixed_groups(spark):
    from tickwise.operators.sequence import rank_within

    rows = [(f"H{i:04d}", "hot") for i in range(1500)] + [(f"C{i}", "cold") for i in range(5)]
    df = spark.createDataFrame(rows, "ticker string, g string").repartition(5)
    got = {(r.g, r.ticker): r.position for r in rank_within(df, "g", "ticker").collect()}
    for g in ("hot", "cold"):
        names = sorted(t for t, gg in rows if gg == g)
        assert [got[(g, t)] for t in names] == list(range(1, len(names) + 1))
