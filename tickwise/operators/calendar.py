"""Exchange calendar and the per-ticker session panel.

The calendar has one row per session (about 250 a year), so it is bounded by
time, not by the data: it is numbered with a single-partition window and
broadcast wherever it is joined.

A ticker's panel is every session from its first to its last bar. It is built
without a join against the calendar: after numbering each bar's session, a
bar followed by a gap expands into itself plus the missing session numbers up
to the next bar (``sequence`` + ``explode``). Everything runs in one pass over
data already partitioned by ticker, and a ticker's panel is bounded by the
calendar length whatever the number of landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import nan_to_null
from tickwise.operators.dedup import dedup_latest_bars


def by_ticker():
    """The one window every per-ticker series uses: ticker, in session order."""
    return Window.partitionBy("ticker").orderBy("sid")


def session_index(sessions: DataFrame) -> DataFrame:
    """(session_date, sid): sessions numbered 1, 2, ... in date order."""
    days = sessions.select("session_date").distinct()
    return days.withColumn("sid", F.row_number().over(Window.orderBy("session_date")))


def day_index(sessions: DataFrame) -> DataFrame:
    """(day, next_sid) for every calendar day from the first to the last
    session: the number of the first session on or after that day. Bounded by
    the calendar span, so a single-partition window is fine."""
    cal = session_index(sessions)
    span = cal.agg(F.min("session_date").alias("_a"), F.max("session_date").alias("_b"))
    days = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    # the first session on or after a day is the smallest session number among
    # that day and every later one: a growing frame over days in reverse order
    # (a frame running to the end would be re-evaluated for every row)
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(cal.withColumnRenamed("session_date", "day"), "day", "left")
        .select("day", F.min("sid").over(later).alias("next_sid"))
    )


def on_sessions(bars: DataFrame, cal: DataFrame) -> DataFrame:
    """Bars dated on a session, with the session number ``sid``; bars on other
    days (a Saturday print, say) drop out."""
    return bars.join(
        F.broadcast(cal.withColumnRenamed("session_date", "date")), "date", "inner"
    )


def expand_panel(bars: DataFrame, cal: DataFrame, carry: list[str]) -> DataFrame:
    """One row per (ticker, session) from each ticker's first to last bar.

    ``bars`` has ticker, sid and the ``carry`` columns, one row per (ticker,
    sid). Gap sessions get ``is_gap`` true and NULL in every carried column.
    """
    nxt = F.lead("sid").over(by_ticker())
    stepped = bars.withColumn("_next", nxt)
    exploded = stepped.select(
        "ticker",
        F.explode(F.sequence(F.col("sid"), F.coalesce(F.col("_next") - 1, F.col("sid")))).alias(
            "psid"
        ),
        "sid",
        *carry,
    )
    is_gap = F.col("psid") != F.col("sid")
    panel = exploded.select(
        "ticker",
        F.col("psid").alias("sid"),
        is_gap.alias("is_gap"),
        *(F.when(~is_gap, F.col(c)).alias(c) for c in carry),
    )
    return panel.join(F.broadcast(cal.withColumnRenamed("session_date", "date")), "sid", "inner")


def filled_price(col: str = "adj_close") -> F.Column:
    """Latest value on or before the session that is a real number above 0."""
    valid = F.when(F.col(col) > 0, F.col(col))
    return F.last(valid, ignorenulls=True).over(
        by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def price_panel(
    prices: DataFrame,
    sessions: DataFrame,
    holdout: str | None = None,
    extra: tuple[str, ...] = (),
    current: bool = False,
) -> DataFrame:
    """Current bars on the calendar: ticker, date, sid, adj_close, is_gap, p
    and any ``extra`` bar columns (NULL on gaps).

    With ``holdout``, bars dated on or after it are filtered at the scan, so no
    value depends on them; each panel then ends at the ticker's last earlier bar.
    ``current=True`` says ``prices`` already holds one row per (ticker, date),
    such as the compacted or silver table, and skips the deduplication shuffle.
    """
    if holdout is not None:
        prices = prices.filter(F.col("date") < F.lit(holdout).cast("date"))
    cur = (prices if current else dedup_latest_bars(prices)).select(
        "ticker", "date", nan_to_null("adj_close").alias("adj_close"), *extra
    )
    cal = session_index(sessions)
    bars = on_sessions(cur, cal).drop("date")
    panel = expand_panel(bars, cal, ["adj_close", *extra])
    return panel.withColumn("p", filled_price("adj_close"))


def align_calendar(prices: DataFrame, sessions: DataFrame, holdout: str | None = None) -> DataFrame:
    """Each ticker's current bars aligned to the exchange calendar."""
    return price_panel(prices, sessions, holdout).select(
        "ticker", "date", "adj_close", "is_gap", "p"
    )


def coverage_gaps(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive gap sessions inside each ticker's panel.

    Computed from the bars alone: a gap run lies between two consecutive bars
    whose session numbers differ by more than one.
    """
    cur = dedup_latest_bars(prices).select("ticker", "date")
    cal = session_index(sessions)
    bars = on_sessions(cur, cal)
    runs = bars.withColumn("_next", F.lead("sid").over(by_ticker())).filter(
        F.col("_next") > F.col("sid") + 1
    )
    days = F.broadcast(cal)
    return (
        runs.join(
            days.select(F.col("sid").alias("_s"), F.col("session_date").alias("gap_start")),
            F.col("_s") == F.col("sid") + 1,
        )
        .join(
            days.select(F.col("sid").alias("_e"), F.col("session_date").alias("gap_end")),
            F.col("_e") == F.col("_next") - 1,
        )
        .select(
            "ticker",
            "gap_start",
            "gap_end",
            (F.col("_next") - F.col("sid") - 1).cast("long").alias("sessions"),
        )
    )


def sessions_through(sessions: DataFrame) -> DataFrame:
    """(day, n_through): how many sessions fall on or before each calendar day
    of the calendar's span. Days before the span count 0 and days after it
    count every session; see :func:`sessions_between`."""
    days = day_index(sessions)
    cal = session_index(sessions).withColumnRenamed("session_date", "day")
    return days.join(cal, "day", "left").select(
        "day",
        F.when(F.col("sid").isNotNull(), F.col("sid"))
        .otherwise(F.col("next_sid") - 1)
        .alias("n_through"),
    )


def sessions_between(df: DataFrame, sessions: DataFrame, after: str, upto: str, name: str) -> DataFrame:
    """Adds ``name`` = number of sessions d with ``after`` < d <= ``upto``
    (both date columns of ``df``); NULL when ``after`` is NULL.

    Each bound is looked up in the per-day running session count (bounded by
    the calendar span and broadcast); bounds outside the span count 0 before
    it and every session after it.
    """
    through = F.broadcast(sessions_through(sessions))
    span = session_index(sessions).agg(
        F.min("session_date").alias("_first"), F.max("session_date").alias("_last"), F.max("sid").alias("_n")
    )
    joined = (
        df.crossJoin(F.broadcast(span))
        .join(through.select(F.col("day").alias("_a_day"), F.col("n_through").alias("_a_n")),
              F.col("_a_day") == F.col(after), "left")
        .join(through.select(F.col("day").alias("_b_day"), F.col("n_through").alias("_b_n")),
              F.col("_b_day") == F.col(upto), "left")
    )

    def resolved(col: str, counted: str) -> F.Column:
        return (
            F.when(F.col(col) < F.col("_first"), F.lit(0))
            .when(F.col(col) > F.col("_last"), F.col("_n"))
            .otherwise(F.col(counted))
        )

    value = F.when(
        F.col(after).isNotNull(), F.greatest(resolved(upto, "_b_n") - resolved(after, "_a_n"), F.lit(0))
    ).cast("long")
    return joined.select(*df.columns, value.alias(name))
