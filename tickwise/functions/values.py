"""Missing values and safe arithmetic.

Vendor files mark a missing number with NaN; the stored tables use NULL. Spark
orders NaN above every number (``NaN > 0`` is true), so NaN is turned into
NULL before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_present(c: Column | str) -> Column:
    """Neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def positive(c: Column) -> Column:
    """The value when it is a real number above zero, else NULL."""
    return F.when(c > 0, c)


def ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, NULL when either side is NULL or den is 0."""
    return F.try_divide(num, F.when(den != 0, den)) - F.lit(1.0)
