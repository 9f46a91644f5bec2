"""Date and pull-id expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.symbols import strip_footnotes, trim_unicode

# Date spellings accepted in change-log pages: "June 23, 2025" and "2025-06-23".
CHANGE_DATE_FORMATS = ("MMMM d, yyyy", "yyyy-MM-dd")


def pull_id_for(when: datetime) -> str:
    """The pull id of a run started at ``when`` (naive values are taken as UTC):
    yyyyMMddTHHmmssZ, so that ids sort in time order."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return when.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def parse_change_date(text: Column) -> Column:
    """Lenient date from a change-log cell: footnotes removed, trimmed, then the
    first format that parses; NULL when none does."""
    cleaned = trim_unicode(strip_footnotes(text))
    return F.coalesce(*(F.try_to_date(cleaned, fmt) for fmt in CHANGE_DATE_FORMATS))
