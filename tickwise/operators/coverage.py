"""Coverage of the price history: per ticker, per sector and against the
index universe.

Joins of bars to the (small) constituent list first reduce the bars to one
row per ticker, so the join and the sector aggregate never move bar-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import is_present, nan_to_null
from tickwise.operators.calendar import on_sessions, price_panel, session_index, sessions_between
from tickwise.operators.dedup import dedup_latest, dedup_latest_bars
from tickwise.operators.membership import (
    active_since,
    build_membership,
    disjoint_spans,
    latest_pull,
    member_rows,
    session_spans,
)
from tickwise.operators.features import trailing_return


def latest_price_dates(prices: DataFrame) -> DataFrame:
    """High-water mark per ticker over every pull and provider; the partial
    aggregate runs map-side, so a ticker re-pulled many times stays cheap."""
    return prices.groupBy("ticker").agg(F.max("date").alias("last_date"))


def history_coverage(prices: DataFrame, top: int = 20) -> DataFrame:
    """Bar count and date range per ticker, the ``top`` tickers by count."""
    per_ticker = dedup_latest_bars(prices).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_ticker.orderBy(F.col("trading_days").desc(), F.col("ticker").asc()).limit(top)


def sector_pairs(constituents: DataFrame) -> DataFrame:
    """Distinct (ticker, gics_sector) of the latest constituent snapshot."""
    return (
        latest_pull(constituents)
        .filter(F.col("ticker").isNotNull())
        .select("ticker", "gics_sector")
        .distinct()
    )


def _sector_counts(bars: DataFrame, constituents: DataFrame) -> DataFrame:
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_ticker.join(sector_pairs(constituents), "ticker", "inner")
        .groupBy("gics_sector")
        .agg(F.count(F.lit(1)).alias("tickers_with_data"), F.sum("_rows").alias("rows"))
        .select("gics_sector", "tickers_with_data", F.col("rows").cast("long"))
    )


def sector_coverage(prices: DataFrame, constituents: DataFrame) -> DataFrame:
    """Tickers with bars and current bar count per sector of today's list."""
    return _sector_counts(dedup_latest_bars(prices), constituents)


def pit_panel(prices: DataFrame, changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Current bars kept only on days their ticker was an index member."""
    bars = dedup_latest_bars(prices).select("ticker", "date", "close", "adj_close", "volume")
    return member_rows(bars, build_membership(changes, constituents))


def pit_sector_coverage(prices: DataFrame, changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Sector coverage counting each bar once and only on member days."""
    return _sector_counts(pit_panel(prices, changes, constituents), constituents)


def approx_tickers_by_sector(prices: DataFrame, constituents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers with data per sector (HyperLogLog++).

    Every landed key has a current bar, so the landed rows can be counted
    directly: a broadcast join to the small sector list, then a map-side
    sketch per sector; no exact distinct and no deduplication shuffle.
    """
    pairs = sector_pairs(constituents)
    return (
        prices.select("ticker")
        .join(pairs, "ticker", "inner")
        .groupBy("gics_sector")
        .agg(F.approx_count_distinct("ticker", rsd).alias("approx_tickers"))
    )


def approx_return_deciles(prices: DataFrame, sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile breakpoints (k = 1..9) of one-session returns per date."""
    panel = price_panel(prices, sessions)
    rets = panel.select("date", trailing_return(1).alias("ret_1")).filter(F.col("ret_1").isNotNull())
    probs = [k / 10.0 for k in range(1, 10)]
    cuts = rets.groupBy("date").agg(F.percentile_approx("ret_1", probs, accuracy).alias("_cuts"))
    return cuts.select(
        "date",
        F.posexplode("_cuts").alias("_i", "cut"),
    ).select("date", (F.col("_i") + 1).cast("int").alias("k"), "cut")


def month_end_close(prices: DataFrame) -> DataFrame:
    """Close and adjusted close on the last held bar of each calendar month."""
    cur = dedup_latest_bars(prices).withColumn("month", F.trunc("date", "month"))
    last = F.max(F.struct("date", "close", "adj_close")).alias("_last")
    return cur.groupBy("ticker", "month").agg(last).select(
        "ticker",
        "month",
        F.col("_last.date").alias("month_end"),
        F.col("_last.close").alias("close"),
        F.col("_last.adj_close").alias("adj_close"),
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Month-over-month return of month-end adjusted closes; NULL unless the
    previous calendar month has a row and both closes are real and above 0."""
    me = month_end_close(prices)
    w = Window.partitionBy("ticker").orderBy("month")
    valid = F.when(nan_to_null("adj_close") > 0, F.col("adj_close"))
    staged = me.select(
        "ticker",
        "month",
        valid.alias("_p"),
        F.lag("month").over(w).alias("_pm"),
        F.lag(valid).over(w).alias("_pp"),
    )
    ok = F.col("_pm") == F.add_months("month", -1)
    return staged.select("ticker", "month", F.when(ok, F.col("_p") / F.col("_pp") - 1.0).alias("ret"))


def stale_prices(
    prices: DataFrame, constituents: DataFrame, sessions: DataFrame, as_of: str, max_lag: int = 5
) -> DataFrame:
    """Current constituents whose history stops more than ``max_lag``
    sessions before ``as_of``, or that have no history."""
    names = current_tickers_exact(constituents)
    last = names.join(latest_price_dates(prices), "ticker", "left").withColumn(
        "_as_of", F.lit(as_of).cast("date")
    )
    counted = sessions_between(last, sessions, "last_date", "_as_of", "sessions_behind")
    return counted.filter(
        F.col("last_date").isNull() | (F.col("sessions_behind") > max_lag)
    ).select("ticker", "last_date", "sessions_behind")


def current_tickers_exact(constituents: DataFrame) -> DataFrame:
    """Distinct non-NULL tickers of the latest snapshot, as stored."""
    return latest_pull(constituents).filter(F.col("ticker").isNotNull()).select("ticker").distinct()


def survivorship_report(
    prices: DataFrame, changes: DataFrame, constituents: DataFrame, since: str = "2004-01-01"
) -> DataFrame:
    """Historical members with and without any priced bar, and the missing share."""
    members = active_since(build_membership(changes, constituents), since)
    priced = prices.filter(is_present("close")).select("ticker").distinct()
    flagged = members.join(priced.withColumn("_p", F.lit(1)), "ticker", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("members"), F.count("_p").alias("with_prices")
    )
    return counts.select(
        F.col("members").cast("long"),
        F.col("with_prices").cast("long"),
        (F.col("members") - F.col("with_prices")).cast("long").alias("without_prices"),
        F.when(
            F.col("members") > 0,
            (F.col("members") - F.col("with_prices")) / F.col("members"),
        ).alias("missing_share"),
    )


__all__ = [
    "latest_price_dates",
    "history_coverage",
    "sector_coverage",
    "pit_panel",
    "pit_sector_coverage",
    "approx_tickers_by_sector",
    "approx_return_deciles",
    "month_end_close",
    "monthly_returns",
    "stale_prices",
    "survivorship_report",
]


def compare_providers(prices: DataFrame, tol: float = 0.001) -> DataFrame:
    """Days and prices in which two providers of a ticker disagree.

    Days that only one provider holds count within the span that both cover.
    Prices are compared where both are positive numbers. A bar is repeated only
    for the pairs that its provider is part of.
    """
    current = dedup_latest(prices, ("provider", "ticker", "date")).select(
        "provider", "ticker", "date", "close", "adj_close"
    )
    span = current.groupBy("ticker", "provider").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    a, b = (span.select("ticker", *(F.col(c).alias(f"{c}_{x}") for c in ("provider", "first", "last"))) for x in "ab")
    pairs = a.join(b, "ticker").where("provider_a < provider_b")
    on = (F.col("ticker") == F.col("_t")) & F.col("provider").isin(F.col("provider_a"), F.col("provider_b"))
    rows = current.join(pairs.withColumnRenamed("ticker", "_t"), on)
    value = F.struct("close", "adj_close")
    days = rows.groupBy("provider_a", "provider_b", "ticker", "date").agg(
        F.max(F.when(F.col("provider") == F.col("provider_a"), value)).alias("a"),
        F.max(F.when(F.col("provider") == F.col("provider_b"), value)).alias("b"),
        F.first(F.greatest("first_a", "first_b")).alias("start"),
        F.first(F.least("last_a", "last_b")).alias("end"),
    )

    def diff(price: str) -> F.Column:
        usable = lambda side: is_present(f"{side}.{price}") & (F.col(f"{side}.{price}") > 0)
        return F.when(usable("a") & usable("b"), F.abs(F.col(f"b.{price}") / F.col(f"a.{price}") - 1))

    common = F.col("date").between(F.col("start"), F.col("end"))
    return days.groupBy("provider_a", "provider_b", "ticker").agg(
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("shared_days"),
        F.count_if(F.col("b").isNull() & common).alias("only_a"),
        F.count_if(F.col("a").isNull() & common).alias("only_b"),
        F.count_if(diff("close") > tol).alias("close_diffs"),
        F.count_if(diff("adj_close") > tol).alias("adj_close_diffs"),
        F.max(diff("close")).alias("max_close_diff"),
    )


def member_price_coverage(
    prices: DataFrame, sessions: DataFrame, changes: DataFrame, constituents: DataFrame, since: str = "2004-01-01"
) -> DataFrame:
    """Per year, how many of the index members' sessions have a price.

    Reads the last date held first, which bounds the calendar. Member days are
    counted from the first and last session of each membership, priced days from
    the bars, so there is never a row per member and day.
    """
    until = str(prices.agg(F.max("date")).first()[0] or "0001-01-01")
    days = session_index(sessions).where(F.col("session_date").between(F.lit(since).cast("date"), F.lit(until).cast("date")))
    spans = disjoint_spans(session_spans(build_membership(changes, constituents), sessions, since, until), "ticker")
    years = days.groupBy(F.year("session_date").alias("year")).agg(F.min("sid").alias("opens"), F.max("sid").alias("closes"))
    shared = F.least("last", "closes") - F.greatest("first", "opens") + 1
    member_days = (
        spans.join(F.broadcast(years), (F.col("first") <= F.col("closes")) & (F.col("last") >= F.col("opens")))
        .groupBy("year", "ticker")
        .agg(F.sum(shared).alias("days"))
    )
    bars = on_sessions(dedup_latest_bars(prices).where(is_present("close")).select("ticker", "date"), days)
    # a bar lies in one span of its ticker at most
    priced = (
        bars.join(spans, "ticker")
        .where(F.col("sid").between(F.col("first"), F.col("last")))
        .groupBy(F.year("date").alias("year"), "ticker")
        .agg(F.count("date").alias("priced"))
    )
    by_ticker = member_days.join(priced, ["year", "ticker"], "left")
    by_year = by_ticker.groupBy("year").agg(
        F.count("ticker").alias("members"),
        F.count_if(F.col("priced").isNull()).alias("unpriced_members"),
        F.sum("days").alias("member_days"),
        F.sum("priced").alias("priced_days"),
    )
    counts = ("members", "unpriced_members", "member_days", "priced_days")
    return (
        years.join(by_year, "year", "left")
        .select("year", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts))
        .withColumn("missing_share", 1 - F.try_divide("priced_days", "member_days"))
    )
