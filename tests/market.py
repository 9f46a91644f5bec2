"""A made-up market: thirty members in two sectors over seven years, a second vendor
that disagrees on some days, a pull without a log and a ticker that stopped trading."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import SparkSession

from tickwise.schemas import TABLES

FIRST, LAST = dt.date(2015, 1, 1), dt.date(2022, 3, 1)
TICKERS = [f"T{i:02}" for i in range(30)]


def weekdays() -> list[dt.date]:
    days = (FIRST + dt.timedelta(i) for i in range((LAST - FIRST).days))
    return [day for day in days if day.weekday() < 5]


def bars(rng: random.Random) -> list[tuple]:
    """Each ticker drifts at a pace of its own, so that past winners go on winning."""
    at, rows = dt.datetime(2022, 3, 1), []
    for i, ticker in enumerate(TICKERS):
        close = 100.0
        for n, day in enumerate(weekdays()):
            close *= 1 + (i - 15) / 20_000 + rng.gauss(0, 0.002 * (1 + i % 5))
            if ticker == "T07" and day >= dt.date(2021, 6, 1):
                break
            rows.append(("v", "p1", at, "f", ticker, ticker, day, close, close * 1.01, close * 0.99, close, close, 1000 + n % 9))
            if i < 2 and n % 50 < 20:
                other = close * (1.1 if n % 50 == 3 else 1.0)
                rows.append(("backup", "p0", at, "f", ticker, ticker, day, other, other, other, other, other, 1000))
    return rows


def write_market(spark: SparkSession, folder: str) -> str:
    rng, at, day = random.Random(12), dt.datetime(2022, 3, 1), LAST
    listed = [
        ("v", "u1", at, day, t, t, "Energy" if i % 2 else "Tech", "s", "", "", str(i), "") for i, t in enumerate(TICKERS)
    ]
    drop_day = dt.datetime(2022, 2, 28)
    tables = {
        "price_pulls": bars(rng),
        "sessions": [(d, "X", False) for d in weekdays()],
        "index_constituents": listed,
        "index_changes": [("v", "u1", at, day, dt.date(2016, 1, 4), "T03", "T03", None, None, "")],
        "ingest_log": [("v", "p1", at, "prices", t, "ok", 1, FIRST, LAST, None) for t in TICKERS],
        "fetch_requests": [("d", 1, t, t, FIRST, LAST) for t in TICKERS[:3]],
        "vendor_drop": [("d", 1, t, drop_day, *[1.0] * 6, 0.0, split) for t, split in zip(TICKERS, (2.0, 0.0, 0.5))],
    }
    for name, schema in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
