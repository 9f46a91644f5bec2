"""Loading the universe and its prices as one pull, on made-up pages and downloads."""

import datetime as dt

import pytest

from tickwise.plans.prices import load_all, read_ingest_log
from tickwise.plans.universe import load_universe
from tickwise.schemas import INDEX_CONSTITUENTS, PRICE_PULLS, UNIVERSE_PAGES, VENDOR_DROP
from tickwise.sources.landing import Landing, landed_pulls, scan_dataset

HEADERS = ("Symbol", "Security", "GICS Sector", "GICS Sub-Industry", "Headquarters Location", "Date added", "CIK", "Founded")
PULL = ("v", "20260921T061534Z", "2026-09-21T06:15:34Z")


def table(*rows) -> str:
    return "<table>" + "".join("<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in row) + "</tr>" for tag, row in rows) + "</table>"


def constituents(*tickers, headers=HEADERS) -> str:
    return table(("th", headers), *(("td", (t, f"{t} Inc", "Energy", "Oil", "Here", "", "1", "1900")) for t in tickers))


def changes(*rows) -> str:
    top = '<tr><th rowspan="2">Date</th><th colspan="2">Added</th><th colspan="2">Removed</th><th rowspan="2">Reason</th></tr>'
    second = "<tr>" + "<th>Ticker</th><th>Security</th>" * 2 + "</tr>"
    body = "".join(f"<tr><td>{d}</td><td>{a}</td><td>x</td><td>{r}</td><td>x</td><td>y</td></tr>" for d, a, r in rows)
    return f"<table>{top}{second}{body}</table>"


def pages(spark, **pulls):
    """Pages of each pull: constituents first, then the change log."""
    rows = [
        (f"{pull}-{kind}", "wiki", pull, dt.datetime(2026, 1, 1), kind, html)
        for pull, parts in pulls.items()
        for kind, html in zip(("constituents", "changes"), parts)
        if html
    ]
    return spark.createDataFrame(rows, UNIVERSE_PAGES)


@pytest.fixture(scope="module")
def universe(spark):
    log = changes(("June 3, 2024", "NEW", "OLD"), ("June 3, 2003", "OLD", "GONE"), ("no date", "A", "B"))
    return pages(spark, u1=(constituents("OLD"), log), u2=(constituents("NEW", "BRK.B"), log), u3=(constituents("LATE"), None))


def bar(drop, symbol, day, close, split=0.0):
    return (drop, 1, symbol, dt.datetime.fromisoformat(day), *[close] * 5, 10.0, 0.0, split)


@pytest.fixture(scope="module")
def drop(spark):
    rows = [
        bar("d1", "NEW", "2026-01-05", 1.0), bar("d2", "NEW", "2026-01-05", 2.0), bar("d2", "NEW", "2026-09-21", 9.0),
        bar("d1", "BRK-B", "2003-12-31", 5.0), bar("d1", "BRK-B", "2026-01-05", 6.0, 2.0), bar("d1", "GONE", "2026-01-05", 7.0),
    ]
    return spark.createDataFrame(rows, VENDOR_DROP)


def test_one_pull_holds_universe_and_prices(spark, scratch, universe, drop):
    held = spark.createDataFrame([], PRICE_PULLS)
    log = load_all(universe, drop, held, scratch, *PULL)
    reason = "no data returned (delisted or unknown symbol)"
    new_year, changed = dt.date(2026, 1, 5), (dt.date(2003, 6, 3), dt.date(2024, 6, 3))
    assert set(map(tuple, log.collect())) == {
        ("index_constituents", None, "ok", 2, None, None, None),
        ("index_changes", None, "ok", 2, *changed, None),
        ("index_membership", None, "ok", 4, None, None, "4 tickers, 1 uncertain intervals"),
        ("prices", "NEW", "ok", 1, new_year, new_year, None),
        ("prices", "BRK.B", "ok", 1, new_year, new_year, None),
        ("prices", "OLD", "error", 0, None, None, reason),
        ("corporate_actions", "BRK.B", "ok", 1, new_year, new_year, None),
    }
    assert {(r.ticker, r.close) for r in scan_dataset(spark, scratch, "prices", PRICE_PULLS).collect()} == {("NEW", 2.0), ("BRK.B", 6.0)}
    assert [pull[:2] for pull in landed_pulls(spark, scratch)] == [PULL[:2]]
    with pytest.raises(FileExistsError):
        load_all(universe, drop, held, scratch, *PULL)


def test_broken_load_leaves_nothing_and_can_be_repeated(spark, scratch, universe, drop, monkeypatch):
    held, write = spark.createDataFrame([], PRICE_PULLS), Landing.write

    def breaks(self, df, dataset):
        if dataset == "corporate_actions":
            raise OSError("disk full")
        write(self, df, dataset)

    monkeypatch.setattr(Landing, "write", breaks)
    with pytest.raises(OSError):
        load_all(universe, drop, held, scratch, *PULL)
    monkeypatch.undo()
    assert scan_dataset(spark, scratch, "prices", PRICE_PULLS).isEmpty()
    assert scan_dataset(spark, scratch, "universe/index_constituents", INDEX_CONSTITUENTS).isEmpty()
    assert load_all(universe, drop, held, scratch, *PULL).count() == 7
    assert scan_dataset(spark, scratch, "prices", PRICE_PULLS).count() == 2


def test_ticker_list_skips_the_universe(spark, scratch, universe, drop):
    held = spark.createDataFrame([], PRICE_PULLS)
    gone = spark.createDataFrame([("GONE",)], "ticker string")
    log = load_all(universe, drop, held, scratch, *PULL, tickers=gone).collect()
    assert [(r.dataset, r.ticker, r.rows) for r in log] == [("prices", "GONE", 1)]
    with pytest.raises(ValueError, match="no universe pull"):
        load_all(universe.where("pull_id = 'u3'"), drop, held, f"{scratch}/none", *PULL)
    with pytest.raises(ValueError, match="unknown load mode"):
        load_all(universe, drop, held, scratch, *PULL, mode="weekly")


def test_second_universe_load_adds_the_new_pull(spark, scratch, universe):
    at = "2026-09-21T06:15:34Z"
    first = load_universe(universe.where("pull_id <> 'u2'"), scratch, at).collect()
    assert {r.pull_id for r in first} == {"u1"}
    both = load_universe(universe, scratch, at).collect()
    assert {r.pull_id for r in both} == {"u1", "u2"} and {r for r in both if r.pull_id == "u1"} == set(first)
    log = read_ingest_log(spark, scratch)
    assert {(r.pull_id, r["count"]) for r in log.groupBy("pull_id").count().collect()} == {("u1", 3), ("u2", 3), ("u3", 3)}
    # a pull that failed is loaded once its missing page is there
    late = universe.union(pages(spark, u3=(None, changes(("June 3, 2024", "LATE", "OLD")))))
    assert {r.pull_id for r in load_universe(late, scratch, at).collect()} == {"u1", "u2", "u3"}
    assert scan_dataset(spark, scratch, "documents/index_pages", UNIVERSE_PAGES).count() == late.count()
