"""HTML listing pages: table located by headers, spans expanded, cells cleaned.

All pages below are made up for the tests.
"""

from tickwise.sources import pages as P

CONSTITUENTS = """<html><body>
<table><tr><th>Symbol</th><th>Exchange</th></tr><tr><td>IDX</td><td>Main</td></tr></table>
<table id="c"><thead><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
<th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th></tr></thead><tbody>
<tr><td><a href="/q">brk.b[1]</a></td><td>Berk &amp; Co</td><td>Financials</td><td>Insurance</td>
<td>Omaha</td><td></td><td>0001067983</td><td>1839</td></tr>
<tr><td> aapl </td><td>Apple</td><td>IT</td><td>Hardware</td><td>Cupertino</td><td>1982-11-30</td><td>0000320193</td><td>1977</td></tr>
</tbody></table></body></html>"""

NO_CIK = CONSTITUENTS.replace("<th>CIK</th>", "").replace("<td>0001067983</td>", "").replace("<td>0000320193</td>", "")

CHANGES = """<html><body>
<table><tr><th>Year</th><th>Changes</th></tr><tr><td>2020</td><td>many</td></tr></table>
<table><thead><tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th><th colspan="2">Removed</th>
<th rowspan="2">Reason</th></tr><tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr></thead>
<tbody>
<tr><td>June 23, 2025</td><td></td><td></td><td>KMB.A[2]</td><td>Old Co</td><td>Bankrupt</td></tr>
<tr><td>2024-12-05</td><td> new </td><td>New Co</td><td>OLD</td><td>Old Co </td><td>Swap</td></tr>
<tr><td>sometime in May</td><td>X</td><td>X Co</td><td></td><td></td><td>Bad date</td></tr>
</tbody></table></body></html>"""

NO_REASON = CHANGES.replace('<th rowspan="2">Reason</th>', "").replace("<td>Bankrupt</td>", "").replace(
    "<td>Swap</td>", "").replace("<td>Bad date</td>", "")


def _pages(spark, rows):
    return spark.createDataFrame(
        [(pid, "site", "p1", None, kind, html) for pid, kind, html in rows],
        "page_id string, provider string, pull_id string, fetched_at timestamp, kind string, html string",
    )


def test_split_tables_expands_spans():
    tables = list(P.split_tables(CHANGES))
    assert tables[1][1] == 2
    assert tables[1][2] == ["effective_date", "added_ticker", "added_security", "removed_ticker", "removed_security", "reason"]


def test_extract_constituents_and_reject(spark):
    pages = _pages(spark, [("ok", "constituents", CONSTITUENTS), ("bad", "constituents", NO_CIK)])
    rows = P.extract_constituents(pages).collect()
    assert {(r.page_id, r.ticker, r.security, r.date_added, r.cik) for r in rows} == {
        ("ok", "BRK.B", "Berk & Co", None, "0001067983"),
        ("ok", "AAPL", "Apple", "1982-11-30", "0000320193"),
    }
    rejected = {r.page_id: r.missing for r in P.rejected_constituent_pages(pages).collect()}
    assert rejected == {"bad": ["cik"]}


def test_extract_changes(spark):
    pages = _pages(spark, [("c1", "changes", CHANGES), ("c2", "changes", NO_REASON)])
    rows = sorted(P.extract_changes(pages).collect(), key=lambda r: (r.page_id, r.date))
    c1 = [r for r in rows if r.page_id == "c1"]
    assert [(str(r.date), r.added_ticker, r.removed_ticker, r.removed_security, r.reason) for r in c1] == [
        ("2024-12-05", "NEW", "OLD", "Old Co", "Swap"),
        ("2025-06-23", None, "KMB.A", "Old Co", "Bankrupt"),
    ]
    assert all(r.reason is None for r in rows if r.page_id == "c2")
    report = {r.page_id: (r.matched, r.dropped_rows) for r in P.change_page_report(pages).collect()}
    assert report == {"c1": (True, 1), "c2": (True, 1)}
