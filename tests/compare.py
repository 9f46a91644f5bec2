"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tickwise.schemas import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return int(v) if isinstance(v, bool) else v


def _key(row: tuple) -> tuple:
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        return (1, str(x))

    return tuple(k(x) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return not isinstance(a, str) and not isinstance(b, str) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: duckdb.DuckDBPyConnection, may_be_empty: bool = False) -> None:
    """Rows are equal in any order, NULL and NaN being different; two empty
    results only pass if they ``may_be_empty``."""
    columns = [column[0] for column in expected.description]
    assert spark_df.columns == columns, (spark_df.columns, columns)
    g = sorted((tuple(map(_norm, row)) for row in spark_df.collect()), key=_key)
    e = sorted((tuple(map(_norm, row)) for row in expected.fetchall()), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    assert g or may_be_empty, "both results are empty"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_same(a, b) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
