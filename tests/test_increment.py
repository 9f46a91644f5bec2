"""An incremental load of a made-up download."""

import datetime as dt

from tickwise.operators.dedup import dedup_latest_bars
from tickwise.plans.prices import load_prices, load_prices_full, read_ingest_log
from tickwise.schemas import PRICE_PULLS
from tickwise.sources.landing import scan_dataset

DROP = (
    "drop_id string, batch_no int, symbol string, ts timestamp_ntz, open double, high double, low double, "
    "close double, adj_close double, volume double, dividends double, stock_splits double"
)


def _row(drop, symbol, day, close, split=0.0):
    ts = dt.datetime.fromisoformat(day)
    return (drop, 1, symbol, ts, close, close, close, close, close, 10.0, 0.0, split)


def _requests(spark, *pairs):
    return spark.createDataFrame([(d, t, t) for d, t in pairs], "drop_id string, ticker string, requested_symbol string")


def _landed(spark, lake):
    return scan_dataset(spark, lake, "prices", PRICE_PULLS)


def test_first_load_and_increment_equal_a_full_load(spark, scratch):
    first = [_row("d1", "PLN", "2026-01-05", 10.0), _row("d1", "SPL", "2026-01-05", 80.0), _row("d1", "SPL", "2026-03-02", 84.0)]
    # SPL splits 4:1, which rescales its history; PLN goes on as before
    later = [
        _row("d2", "PLN", "2026-01-05", 10.0), _row("d2", "PLN", "2026-03-03", 11.0),
        _row("d2", "SPL", "2026-01-05", 20.0), _row("d2", "SPL", "2026-03-02", 21.0), _row("d2", "SPL", "2026-03-03", 22.0, 4.0),
    ]
    a, b = (spark.createDataFrame(rows, DROP) for rows in (first, later))
    load_prices_full(a, _requests(spark, ("d1", "PLN"), ("d1", "SPL")), scratch, "v", "20260302T220000Z", "2026-03-02T22:00:00Z")
    requests = _requests(spark, ("d2", "PLN"), ("d2", "SPL"), ("d2", "GONE"))
    # repeated rows of the download change nothing
    added = load_prices(
        b.union(b), requests, _landed(spark, scratch), scratch, "v", "20260303T220000Z", "2026-03-03T22:00:00Z", today="2026-03-04"
    )
    assert {(r.ticker, str(r.date), r.close) for r in added.collect()} == {
        ("PLN", "2026-01-05", 10.0), ("PLN", "2026-03-03", 11.0),
        ("SPL", "2026-01-05", 20.0), ("SPL", "2026-03-02", 21.0), ("SPL", "2026-03-03", 22.0),
    }
    current = {(r.ticker, str(r.date), r.close) for r in dedup_latest_bars(_landed(spark, scratch)).collect()}
    assert current == {(s, str(ts.date()), close) for _, _, s, ts, _, _, _, close, *_ in later}
    log = read_ingest_log(spark, scratch).filter("pull_id = '20260303T220000Z'").collect()
    assert sorted((r.dataset, r.ticker, r.status, r.rows) for r in log) == [
        ("corporate_actions", "SPL", "ok", 1),
        ("prices", "GONE", "error", 0), ("prices", "PLN", "ok", 2), ("prices", "SPL", "ok", 3),
    ]


def test_overlapping_drops_have_an_order_and_one_log_row(spark, scratch):
    drop = spark.createDataFrame([_row("d1", "ABC", "2026-01-05", 1.0), _row("d2", "ABC", "2026-01-05", 2.0)], DROP)
    requests = _requests(spark, ("d1", "ABC"), ("d2", "ABC"), ("d3", "ABC"))
    load_prices_full(drop, requests, scratch, "v", "20260105T220000Z", "2026-01-05T22:00:00Z")
    assert [r.close for r in dedup_latest_bars(_landed(spark, scratch)).collect()] == [2.0]
    assert [(r.ticker, r.status, r.rows) for r in read_ingest_log(spark, scratch).collect()] == [("ABC", "ok", 2)]
