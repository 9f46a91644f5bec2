"""Members that probably changed their ticker, on made-up lists."""

import datetime as dt

from tickwise.operators.membership import resolve_renames
from tickwise.schemas import INDEX_CHANGES, INDEX_CONSTITUENTS, PRICE_PULLS

AT, DAY = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)


def listed(pull, ticker, security, cik):
    return ("v", pull, AT, DAY, ticker, security, "Tech", "s", "", "", cik, "")


def test_new_tickers_by_company_number_and_name(spark):
    constituents = [
        listed("p1", "OLDN", "Number Inc", "77"),
        listed("p2", "NEWN", "Number Holdings", "77"),
        listed("p2", "NEWA", "Named  Corp", ""),
        listed("p2", "TWO1", "Twin", "1"),
        listed("p2", "TWO2", "twin", "2"),
        listed("p2", "NONE", None, None),
    ]
    added = {"OLDN": "Number Inc", "OLDA": " named corp\t", "TWIN": "TWIN", "LOST": None, "GONE": " "}
    changes = [("v", "p2", AT, DAY, DAY, ticker, name, None, None, "") for ticker, name in added.items()]
    price = ("v", "p1", AT, "f", "OLDN", "OLDN", DAY, *[1.0] * 5, 1)
    found = resolve_renames(
        spark.createDataFrame(changes, INDEX_CHANGES),
        spark.createDataFrame(constituents, INDEX_CONSTITUENTS),
        spark.createDataFrame([price], PRICE_PULLS),
    )
    assert {r.ticker: (r.start_date, r.candidates, r.new_ticker, r.last_bar) for r in found.collect()} == {
        "OLDN": (DAY, 1, "NEWN", DAY),
        "OLDA": (DAY, 1, "NEWA", None),
        "TWIN": (DAY, 2, None, None),
        "LOST": (DAY, 0, None, None),
        "GONE": (DAY, 0, None, None),
    }
