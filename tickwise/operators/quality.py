"""Data quality: rule counts, recomputed adjustment factors and a check of
the vendor's adjusted close against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import nan_to_null
from tickwise.operators.calendar import session_index
from tickwise.operators.dedup import dedup_latest_actions, dedup_latest_bars

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def _rule(name: str, checked: F.Column, failed: F.Column):
    return F.struct(F.lit(name).alias("rule"), checked.alias("checked"), failed.alias("failed")).alias(name)


def bar_rules() -> dict[str, F.Column]:
    """Whether a bar breaks each rule that needs no other bar. ``sid`` is the number
    of its session, NULL off the calendar."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    null_price = F.lit(False)
    non_positive = F.lit(False)
    for col in PRICE_COLUMNS:
        null_price = null_price | F.col(col).isNull() | F.isnan(col)
        non_positive = non_positive | F.coalesce(F.col(col) <= 0, F.lit(False))
    complete = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    ordered = (lo <= F.least(o, c)) & (F.least(o, c) <= F.greatest(o, c)) & (F.greatest(o, c) <= h)
    return {
        "null_price": null_price,
        "non_positive_price": non_positive,
        "ohlc_order": complete & ~ordered,
        "negative_volume": F.col("volume") < 0,
        "off_calendar": F.col("sid").isNull(),
    }


def bar_rule_counts(cur: DataFrame, sessions: DataFrame, move: float) -> DataFrame:
    """All rules over current bars in one pass per ticker."""
    days = F.broadcast(session_index(sessions).withColumnRenamed("session_date", "date"))
    series = Window.partitionBy("ticker").orderBy("date")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    close, previous = nan_to_null("close"), F.col("_previous")
    rows = cur.join(days, "date", "left").withColumns(
        {
            "_previous": F.lag(close).over(series),
            # sessions without a bar since the ticker's last one
            "_gap": F.col("sid") - F.last("sid", ignorenulls=True).over(before) - 1,
        }
    )
    n, gaps = F.count(F.lit(1)), F.sum("_gap")
    usable = (close > 0) & (previous > 0)
    agg = rows.agg(
        *(_rule(name, n, F.count_if(broken)) for name, broken in bar_rules().items()),
        _rule("extreme_move", F.count_if(usable), F.count_if(usable & (F.abs(F.try_divide(close, previous) - 1.0) > move))),
        _rule("gap", F.count("sid") + F.coalesce(gaps, F.lit(0)), gaps),
    )
    rules = F.array(*(F.col(c) for c in agg.columns))
    return agg.select(F.explode(rules).alias("r")).select("r.*")


def judged_bars(current: DataFrame, sessions: DataFrame, move: float = 0.5) -> DataFrame:
    """Current bars (NaN as NULL) with ``reasons``: every rule that each breaks.

    A bar that breaks no other rule is a ``spike`` if its close lies more than
    ``move`` above, or more than ``move`` below, both the nearest earlier and the
    nearest later close of such a bar. A price that stays where it jumped is none.
    """
    days = F.broadcast(session_index(sessions).withColumnRenamed("session_date", "date"))
    names = F.array(*(F.when(broken, F.lit(name)) for name, broken in bar_rules().items()))
    rows = current.join(days, "date", "left").withColumn("reasons", F.array_compact(names))
    rows = rows.withColumn("_sound", F.when(F.size("reasons") == 0, F.col("close")))
    series = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
    from_last, from_next = (F.col("_sound") / F.expr(f"{side}(_sound) {series}") - 1.0 for side in ("lag", "lead"))
    spike = ((from_last > move) & (from_next > move)) | ((from_last < -move) & (from_next < -move))
    reasons = F.when(spike, F.array(F.lit("spike"))).otherwise(F.col("reasons"))
    return rows.select(*current.columns, reasons.alias("reasons"))


def duplicate_key_counts(prices: DataFrame) -> DataFrame:
    per_key = prices.groupBy("provider", "pull_id", "ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit("duplicate_key").alias("rule"),
        F.sum("_n").alias("checked"),
        F.sum(F.col("_n") - 1).alias("failed"),
    )


def dq_results(prices: DataFrame, sessions: DataFrame, move: float = 0.5, current: DataFrame | None = None) -> DataFrame:
    """Rows checked and failed per rule, over landed rows (duplicate_key) and
    current bars (all other rules). ``current`` gives the current bars where a
    table holds them already."""
    cur = dedup_latest_bars(prices) if current is None else current
    return duplicate_key_counts(prices).unionByName(bar_rule_counts(cur, sessions, move)).select(
        "rule",
        F.coalesce(F.col("checked"), F.lit(0)).cast("long").alias("checked"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
    )


def adjustment_factors(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Dividend and split factors per current bar."""
    return bars_with_factors(prices, actions).select("ticker", "date", "div_factor", "split_factor")


def bars_with_factors(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Close and adjusted close of each current bar with its dividend and split factors.

    Bars and actions of a ticker are one series ordered by date, with actions
    before bars on the same day. A dividend's prior close is the last
    positive close strictly before its ex-date; a bar's factor is the product
    over actions strictly after it (a suffix product over the same window).
    """
    bars = dedup_latest_bars(prices).select(
        "ticker", "date", F.lit(1).alias("_kind"), nan_to_null("close").alias("_close"),
        nan_to_null("adj_close").alias("adj_close"), F.lit(None).cast("double").alias("_div"), F.lit(None).cast("double").alias("_split"),
    )
    acts = dedup_latest_actions(actions).filter(F.col("value").isNotNull())
    events = acts.select(
        "ticker",
        "date",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("double").alias("_close"),
        F.lit(None).cast("double").alias("adj_close"),
        F.when(F.col("action_type") == "dividend", F.col("value")).alias("_div"),
        F.when(F.col("action_type") == "split", F.col("value")).alias("_split"),
    )
    series = bars.unionByName(events)
    w = Window.partitionBy("ticker").orderBy("date", "_kind")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # "strictly after" as a growing frame over the reversed order, which Spark
    # evaluates incrementally (a shrinking frame would be recomputed per row)
    reverse = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("_kind").desc())
    after = reverse.rowsBetween(Window.unboundedPreceding, -1)
    ref_close = F.last(F.when(F.col("_close") > 0, F.col("_close")), ignorenulls=True).over(before)
    f = 1.0 - F.col("_div") / F.col("_ref")
    factor = F.when(F.col("_div").isNotNull(), F.when((F.col("_ref").isNotNull()) & (f > 0) & (f <= 1), f).otherwise(1.0))
    staged = series.withColumn("_ref", ref_close).withColumn("_f", factor)
    out = staged.select(
        "ticker",
        "date",
        "_kind",
        F.col("_close").alias("close"),
        "adj_close",
        F.coalesce(F.product("_f").over(after), F.lit(1.0)).alias("div_factor"),
        F.coalesce(F.product("_split").over(after), F.lit(1.0)).alias("split_factor"),
    )
    return out.filter(F.col("_kind") == 1).drop("_kind")


def adj_close_check(prices: DataFrame, actions: DataFrame, tol: float = 0.001) -> DataFrame:
    """Bars whose vendor adjusted close disagrees with close x dividend factor
    by more than ``tol``, both rescaled to the ticker's last such bar."""
    usable = bars_with_factors(prices, actions).filter((F.col("close") > 0) & (F.col("adj_close") > 0))
    rows = usable.select(
        "ticker", "date", (F.col("close") * F.col("div_factor")).alias("_a"), F.col("adj_close").alias("_b")
    )
    whole = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled = rows.select(
        "ticker",
        "date",
        F.try_divide(F.col("_a"), F.last("_a").over(whole)).alias("expected"),
        F.try_divide(F.col("_b"), F.last("_b").over(whole)).alias("vendor"),
    ).withColumn("rel_diff", F.abs(F.try_divide(F.col("expected"), F.col("vendor")) - 1.0))
    return scaled.filter(F.col("rel_diff") > tol)


def adjusted_history(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Current bars with prices recomputed from the current actions.

    ``total_return_close`` = close x dividend factor (what the vendor's
    adjusted close should be), ``as_traded_close`` = close x split factor
    (the print before later splits were applied), next to the vendor's own
    adjusted close.
    """
    return bars_with_factors(prices, actions).select(
        "ticker",
        "date",
        "close",
        "adj_close",
        "div_factor",
        "split_factor",
        (F.col("close") * F.col("div_factor")).alias("total_return_close"),
        (F.col("close") * F.col("split_factor")).alias("as_traded_close"),
    )
