"""Ticker spellings.

Index pages write tickers with footnote marks (``BRK.B[1]``), odd case and
stray white space; the vendor spells a class share with a dash (``BRK-B``).
The canonical ticker keeps the dot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Footnote marks such as "[1]" or "[note 3]", shortest match.
FOOTNOTE = r"\[.*?\]"
# White space at either end, Unicode spaces included (non-breaking space,
# ideographic space, the ASCII separator controls).
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_footnotes(c: Column) -> Column:
    return F.regexp_replace(c, FOOTNOTE, "")


def trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_ticker(c: Column | str) -> Column:
    """Canonical ticker: footnotes removed, trimmed, upper-cased; blank -> NULL."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(trim_unicode(strip_footnotes(col)))
    return F.when(cleaned != "", cleaned)


def plain_name(c: Column | str) -> Column:
    """A company name for comparison: lower case, trimmed, single spaces; blank -> NULL."""
    col = F.col(c) if isinstance(c, str) else c
    name = F.lower(F.regexp_replace(trim_unicode(col), r"(?U)\s+", " "))
    return F.when(name != "", name)


def vendor_symbol(ticker: Column | str) -> Column:
    """The vendor's spelling of a canonical ticker: each '.' becomes '-'."""
    col = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.translate(col, ".", "-")
