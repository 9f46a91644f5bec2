"""Archived HTML listing pages -> table cells -> constituent and change rows.

Executors split each page into tables with the standard library's HTML parser
(a small per-row helper inside ``mapInPandas``): one output row per body row,
carrying the table's header names and the row's cells, with ``rowspan`` and
``colspan`` expanded. Choosing the table, naming columns and cleaning values
are Spark expressions over those rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.dates import parse_change_date
from tickwise.functions.symbols import clean_ticker, trim_unicode

# Columns a constituents table must have, by normalised header name.
CONSTITUENT_HEADERS = (
    "symbol",
    "security",
    "gics_sector",
    "gics_sub_industry",
    "headquarters_location",
    "date_added",
    "cik",
    "founded",
)
# Output column for each required header.
CONSTITUENT_OUTPUT = {
    "symbol": "ticker",
    "security": "security",
    "gics_sector": "gics_sector",
    "gics_sub_industry": "gics_sub_industry",
    "headquarters_location": "headquarters",
    "date_added": "date_added",
    "cik": "cik",
    "founded": "founded",
}

ROW_SCHEMA = (
    "page_id string, kind string, table_no int, header_rows int, headers array<string>, "
    "row_no int, cells array<string>"
)


class _TableSplitter(HTMLParser):
    """Collects every <table> as rows of (text, is_header, rowspan, colspan)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[str, bool, int, int]]]] = []
        self._stack: list[list] = []
        self._row: list | None = None
        self._cell: list | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append([])
            self.tables.append(self._stack[-1])
        elif not self._stack:
            return
        elif tag == "tr":
            self._row = []
            self._stack[-1].append(self._row)
        elif tag in ("td", "th"):
            if self._row is None:
                self._row = []
                self._stack[-1].append(self._row)
            a = dict(attrs)
            self._cell = [[], tag == "th", _span(a.get("rowspan")), _span(a.get("colspan"))]
            self._row.append(self._cell)
        elif tag == "br" and self._cell is not None:
            self._cell[0].append(" ")

    def handle_endtag(self, tag):
        if tag == "table" and self._stack:
            self._stack.pop()
            self._row = self._cell = None
        elif tag == "tr":
            self._row = self._cell = None
        elif tag in ("td", "th"):
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell[0].append(data)


def _span(v) -> int:
    try:
        return max(1, int(str(v).strip()))
    except (TypeError, ValueError):
        return 1


def _grid(rows) -> list[list[tuple[str, bool]]]:
    """Expand rowspan and colspan into a rectangular grid of (text, is_header)."""
    grid: list[list] = []
    pending: dict[tuple[int, int], tuple[str, bool]] = {}
    for r, row in enumerate(rows):
        out: list = []
        col = 0
        cells = list(row)
        while cells or (r, col) in pending:
            if (r, col) in pending:
                out.append(pending.pop((r, col)))
                col += 1
                continue
            text_parts, is_th, rs, cs = cells.pop(0)
            text = "".join(text_parts)
            for dc in range(cs):
                out.append((text, is_th))
                for dr in range(1, rs):
                    pending[(r + dr, col + dc)] = (text, is_th)
            col += cs
        grid.append(out)
    return grid


def _column_names(header: list[list[tuple[str, bool]]]) -> list[str]:
    """One name per column from its header cells, top to bottom. A cell that
    spans several rows appears in each of them and counts once."""
    names = [["_".join(re.findall("[a-z0-9]+", text.lower())) for text, _ in row] for row in header]
    return ["_".join(dict.fromkeys(row[i] for row in names if i < len(row))) for i in range(len(names[0]))]


def split_tables(html: str):
    """(table_no, header_rows, headers, body rows) for every table of a page.

    Header rows are the leading rows made only of <th> cells. With two, a
    column whose two header cells agree (a cell spanning both rows) takes one
    name, others join top and bottom with '_'.
    """
    parser = _TableSplitter()
    parser.feed(html or "")
    parser.close()
    for t_no, rows in enumerate(parser.tables):
        grid = _grid(rows)
        n_head = 0
        while n_head < len(grid) and grid[n_head] and all(th for _, th in grid[n_head]):
            n_head += 1
        headers = _column_names(grid[: 2 if n_head == 2 else 1]) if grid else []
        body = [[t for t, _ in row] for row in grid[n_head:] if row]
        yield t_no, n_head, headers, body


def _rows_of_pages(batches: Iterator) -> Iterator:
    import pandas as pd

    columns = ["page_id", "kind", "table_no", "header_rows", "headers", "row_no", "cells"]
    for pdf in batches:
        out = []
        for page_id, kind, html in zip(pdf["page_id"], pdf["kind"], pdf["html"]):
            for t_no, n_head, headers, body in split_tables(html):
                if not body:
                    out.append((page_id, kind, t_no, n_head, headers, -1, []))
                for r_no, cells in enumerate(body):
                    out.append((page_id, kind, t_no, n_head, headers, r_no, cells))
        yield pd.DataFrame(out, columns=columns)


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per (page, table, body row); an empty table gives one row with
    row_no -1 so its headers are still seen."""
    return pages.select("page_id", "kind", "html").mapInPandas(_rows_of_pages, ROW_SCHEMA)


def _cell(name: str) -> F.Column:
    """Cleaned text of the column named ``name`` (NULL when absent or blank)."""
    idx = F.array_position(F.col("headers"), name)
    raw = F.when(idx > 0, F.element_at(F.col("cells"), idx.cast("int")))
    text = trim_unicode(raw)
    return F.when(text != "", text)


def _first_table(rows: DataFrame, matches: F.Column) -> DataFrame:
    cand = rows.filter(matches).groupBy("page_id").agg(F.min("table_no").alias("table_no"))
    return rows.join(cand, ["page_id", "table_no"], "left_semi")


def constituent_tables(rows: DataFrame) -> DataFrame:
    """Rows (from :func:`table_rows`) of each constituents page's chosen
    table, with the list of required headers it lacks (empty when valid)."""
    rows = rows.filter(F.col("kind") == "constituents")
    has_keys = (
        (F.col("header_rows") == 1)
        & F.array_contains("headers", "symbol")
        & F.array_contains("headers", "security")
    )
    chosen = _first_table(rows, has_keys)
    required = F.array(*(F.lit(h) for h in CONSTITUENT_HEADERS))
    return chosen.withColumn("missing", F.array_except(required, F.col("headers")))


def extract_constituents(pages: DataFrame) -> DataFrame:
    """Constituent rows of every valid constituents page."""
    return constituents_from_rows(table_rows(pages))


def constituents_from_rows(rows: DataFrame) -> DataFrame:
    chosen = constituent_tables(rows).filter((F.size("missing") == 0) & (F.col("row_no") >= 0))
    cols = [
        clean_ticker(_cell("symbol")).alias("ticker")
        if h == "symbol"
        else _cell(h).alias(CONSTITUENT_OUTPUT[h])
        for h in CONSTITUENT_HEADERS
    ]
    return chosen.select("page_id", *cols)


def rejected_constituent_pages(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """(page_id, missing): pages whose chosen table lacks required columns,
    or that have no table with Symbol and Security (missing = all required)."""
    rows = table_rows(pages) if rows is None else rows
    all_pages = pages.filter(F.col("kind") == "constituents").select("page_id")
    chosen = constituent_tables(rows).select("page_id", "missing").distinct()
    required = F.array(*(F.lit(h) for h in CONSTITUENT_HEADERS))
    return (
        all_pages.join(chosen, "page_id", "left")
        .select("page_id", F.coalesce(F.col("missing"), required).alias("missing"))
        .filter(F.size("missing") > 0)
    )


def change_tables(rows: DataFrame) -> DataFrame:
    """Rows of each change-log page's chosen table (two header rows with
    added and removed tickers)."""
    rows = rows.filter(F.col("kind") == "changes")
    has_keys = (
        (F.col("header_rows") == 2)
        & F.array_contains("headers", "added_ticker")
        & F.array_contains("headers", "removed_ticker")
    )
    return _first_table(rows, has_keys)


def _change_rows(rows: DataFrame) -> DataFrame:
    chosen = change_tables(rows).filter(F.col("row_no") >= 0)
    date_idx = F.array_position(F.transform("headers", lambda h: F.instr(h, "date") > 0), True)
    date_text = F.when(date_idx > 0, F.element_at("cells", date_idx.cast("int")))
    return chosen.select(
        "page_id",
        "row_no",
        parse_change_date(date_text).alias("date"),
        clean_ticker(_cell("added_ticker")).alias("added_ticker"),
        _cell("added_security").alias("added_security"),
        clean_ticker(_cell("removed_ticker")).alias("removed_ticker"),
        _cell("removed_security").alias("removed_security"),
        _cell("reason").alias("reason"),
    )


def extract_changes(pages: DataFrame) -> DataFrame:
    """Change rows of every change-log page; rows with an unparseable date dropped."""
    return changes_from_rows(table_rows(pages))


def changes_from_rows(rows: DataFrame) -> DataFrame:
    return _change_rows(rows).filter(F.col("date").isNotNull()).drop("row_no")


def change_page_report(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """(page_id, matched, dropped_rows) for every change-log page."""
    rows = table_rows(pages) if rows is None else rows
    all_pages = pages.filter(F.col("kind") == "changes").select("page_id")
    counts = _change_rows(rows).groupBy("page_id").agg(
        F.count_if(F.col("date").isNull()).alias("dropped_rows")
    )
    matched = change_tables(rows).select("page_id").distinct().withColumn("matched", F.lit(True))
    return (
        all_pages.join(matched, "page_id", "left")
        .join(counts, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("matched", F.lit(False)).alias("matched"),
            F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"),
        )
    )


__all__ = [
    "split_tables",
    "table_rows",
    "extract_constituents",
    "rejected_constituent_pages",
    "extract_changes",
    "change_page_report",
]
