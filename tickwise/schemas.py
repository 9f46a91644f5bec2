"""Declared schemas of every stored table.

Every read passes one of these, so types never depend on what a single file
happens to contain (a column that is NULL in every row of one pull, a pull id
that looks like a number, and so on).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, F, L, I, TS, NTZ, B = (
    T.StringType(),
    T.DateType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE = (("provider", S), ("pull_id", S), ("pulled_at", TS), ("source_file", S))

BAR_VALUES = (
    ("open", F),
    ("high", F),
    ("low", F),
    ("close", F),
    ("adj_close", F),
    ("volume", L),
)

PRICE_PULLS = _schema(*LINEAGE, ("ticker", S), ("source_symbol", S), ("date", D), *BAR_VALUES)

ACTION_PULLS = _schema(
    *LINEAGE, ("ticker", S), ("source_symbol", S), ("date", D), ("action_type", S), ("value", F)
)

VENDOR_DROP = _schema(
    ("drop_id", S),
    ("batch_no", I),
    ("symbol", S),
    ("ts", NTZ),
    ("open", F),
    ("high", F),
    ("low", F),
    ("close", F),
    ("adj_close", F),
    ("volume", F),
    ("dividends", F),
    ("stock_splits", F),
)

FETCH_REQUESTS = _schema(
    ("drop_id", S),
    ("batch_no", I),
    ("ticker", S),
    ("requested_symbol", S),
    ("fetch_start", D),
    ("fetch_end", D),
)

CONSTITUENT_COLUMNS = (
    "ticker",
    "security",
    "gics_sector",
    "gics_sub_industry",
    "headquarters",
    "date_added",
    "cik",
    "founded",
)

INDEX_CONSTITUENTS = _schema(
    ("provider", S),
    ("pull_id", S),
    ("pulled_at", TS),
    ("snapshot_date", D),
    *((c, S) for c in CONSTITUENT_COLUMNS),
)

CHANGE_COLUMNS = (
    ("date", D),
    ("added_ticker", S),
    ("added_security", S),
    ("removed_ticker", S),
    ("removed_security", S),
    ("reason", S),
)

INDEX_CHANGES = _schema(
    ("provider", S), ("pull_id", S), ("pulled_at", TS), ("snapshot_date", D), *CHANGE_COLUMNS
)

MEMBERSHIP = _schema(("ticker", S), ("start_date", D), ("end_date", D), ("note", S))

UNIVERSE_PAGES = _schema(
    ("page_id", S),
    ("provider", S),
    ("pull_id", S),
    ("fetched_at", TS),
    ("kind", S),
    ("html", S),
)

INGEST_LOG_VALUES = (
    ("dataset", S),
    ("ticker", S),
    ("status", S),
    ("rows", L),
    ("first_date", D),
    ("last_date", D),
    ("message", S),
)

INGEST_LOG = _schema(("provider", S), ("pull_id", S), ("pulled_at", TS), *INGEST_LOG_VALUES)

FILE_INVENTORY = _schema(("side", S), ("relative_path", S), ("length", L), ("modified_at", TS))

SESSIONS = _schema(("session_date", D), ("exchange", S), ("early_close", B))

TABLES: dict[str, T.StructType] = {
    "price_pulls": PRICE_PULLS,
    "action_pulls": ACTION_PULLS,
    "vendor_drop": VENDOR_DROP,
    "fetch_requests": FETCH_REQUESTS,
    "index_constituents": INDEX_CONSTITUENTS,
    "index_changes": INDEX_CHANGES,
    "universe_pages": UNIVERSE_PAGES,
    "ingest_log": INGEST_LOG,
    "file_inventory": FILE_INVENTORY,
    "sessions": SESSIONS,
}
