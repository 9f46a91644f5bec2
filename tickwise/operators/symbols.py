"""Symbol map from every raw ticker spelling to canonical and vendor forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.symbols import clean_ticker, vendor_symbol


def canonicalize_symbols(changes: DataFrame, constituents: DataFrame, requests: DataFrame) -> DataFrame:
    raw = (
        changes.select(F.col("added_ticker").alias("raw"))
        .unionByName(changes.select(F.col("removed_ticker").alias("raw")))
        .unionByName(constituents.select(F.col("ticker").alias("raw")))
        .unionByName(requests.select(F.col("ticker").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    ticker = clean_ticker("raw")
    return raw.select("raw", ticker.alias("ticker"), vendor_symbol(ticker).alias("source_symbol"))
