"""Per-ticker time-series features on the session panel.

``t`` counts a ticker's panel sessions, so gap sessions count and ``p`` is the
forward-filled adjusted close. Every feature is a window function over the same
spec (ticker, in session order), so Spark evaluates them together after the
one shuffle on ticker that the panel already needed. A value is NULL when a
session it needs lies outside the panel, an input is NULL, or a divisor is 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import ratio_minus_one
from tickwise.operators.calendar import by_ticker, price_panel

TRAILING_HORIZONS = (1, 5, 20, 60, 252)
FORWARD_HORIZONS = (1, 5, 21)
ANNUALISE = math.sqrt(252.0)


def _rows(lo: int, hi: int):
    return by_ticker().rowsBetween(lo, hi)


def trailing_return(h: int) -> Column:
    return ratio_minus_one(F.col("p"), F.lag("p", h).over(by_ticker()))


def forward_return(h: int) -> Column:
    return ratio_minus_one(F.lead("p", h).over(by_ticker()), F.col("p"))


def momentum_12_1() -> Column:
    """Return from 252 to 21 sessions ago; nothing from the latest month."""
    w = by_ticker()
    return ratio_minus_one(F.lag("p", 21).over(w), F.lag("p", 252).over(w))


def reversal_5() -> Column:
    return -trailing_return(5)


def full_window(col: str, lo: int, hi: int) -> Column:
    """True when all sessions lo..hi exist and ``col`` is non-NULL on each."""
    return F.count(col).over(_rows(lo, hi)) == (hi - lo + 1)


def volatility_20(ret_col: str = "ret_1") -> Column:
    w = _rows(-19, 0)
    return F.when(full_window(ret_col, -19, 0), F.stddev_samp(ret_col).over(w) * ANNUALISE)


def avg_volume_20() -> Column:
    return F.when(full_window("volume", -19, 0), F.avg("volume").over(_rows(-19, 0)))


def abnormal_volume() -> Column:
    mean_prev = F.avg("volume").over(_rows(-20, -1))
    ok = full_window("volume", -20, -1) & F.col("volume").isNotNull() & (mean_prev != 0)
    return F.when(ok, F.col("volume") / mean_prev)


def distance_from_high() -> Column:
    hi = F.max("p").over(_rows(-251, 0))
    return F.when(full_window("p", -251, 0), F.col("p") / hi - 1.0)


def drawdown() -> Column:
    running = F.max("p").over(_rows(Window.unboundedPreceding, 0))
    return F.when(F.col("p").isNotNull(), F.col("p") / running - 1.0)


def with_ret_1(panel: DataFrame) -> DataFrame:
    return panel.withColumn("ret_1", trailing_return(1))


def trailing_returns(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    panel = price_panel(prices, sessions)
    return panel.select(
        "ticker", "date", *(trailing_return(h).alias(f"ret_{h}") for h in TRAILING_HORIZONS)
    )


def momentum(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    return price_panel(prices, sessions).select("ticker", "date", momentum_12_1().alias("mom_12_1"))


def short_term_reversal(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    return price_panel(prices, sessions).select("ticker", "date", reversal_5().alias("rev_5"))


def rolling_volatility(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    panel = with_ret_1(price_panel(prices, sessions))
    return panel.select("ticker", "date", volatility_20().alias("vol_20"))


def rolling_volume(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    panel = price_panel(prices, sessions, extra=("volume",))
    return panel.select("ticker", "date", avg_volume_20().alias("avg_volume_20"))


def abnormal_volume_table(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    panel = price_panel(prices, sessions, extra=("volume",))
    return panel.select("ticker", "date", abnormal_volume().alias("abnormal_volume"))


def distance_from_high_table(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    panel = price_panel(prices, sessions)
    return panel.select("ticker", "date", distance_from_high().alias("dist_high_252"))


def drawdown_table(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    return price_panel(prices, sessions).select("ticker", "date", drawdown().alias("drawdown"))


def forward_returns(prices: DataFrame, sessions: DataFrame, holdout: str = "2023-01-01") -> DataFrame:
    """Forward returns on the panel of bars dated before ``holdout``; the
    holdout filter reaches the Parquet scan, so no later bar is read."""
    panel = price_panel(prices, sessions, holdout=holdout)
    return panel.select(
        "ticker", "date", *(forward_return(h).alias(f"fwd_{h}") for h in FORWARD_HORIZONS)
    )


GOLD_COLUMNS = (
    "ticker",
    "date",
    "ret_1",
    "ret_5",
    "ret_20",
    "ret_60",
    "ret_252",
    "mom_12_1",
    "rev_5",
    "vol_20",
    "avg_volume_20",
    "abnormal_volume",
    "dist_high_252",
    "drawdown",
    "fwd_1",
    "fwd_5",
    "fwd_21",
)


def gold_features(
    prices: DataFrame,
    sessions: DataFrame,
    holdout: str | None = "2023-01-01",
    extra_horizons: tuple[int, ...] = (),
    current: bool = False,
) -> DataFrame:
    """Every feature and forward return per (ticker, session); with a holdout,
    sessions on or after it are absent and never read. ``extra_horizons`` adds
    ``fwd_h`` columns for other horizons. Unused columns are pruned by the
    optimizer, so callers needing one signal pay for one window pass. With
    ``current=True`` the input is taken as already deduplicated (see
    :func:`tickwise.operators.calendar.price_panel`)."""
    forward = tuple(dict.fromkeys((*FORWARD_HORIZONS, *extra_horizons)))
    panel = price_panel(prices, sessions, holdout=holdout, extra=("volume",), current=current)
    staged = panel.select(
        "ticker",
        "sid",
        "date",
        "p",
        "volume",
        *(trailing_return(h).alias(f"ret_{h}") for h in TRAILING_HORIZONS),
        momentum_12_1().alias("mom_12_1"),
        avg_volume_20().alias("avg_volume_20"),
        abnormal_volume().alias("abnormal_volume"),
        distance_from_high().alias("dist_high_252"),
        drawdown().alias("drawdown"),
        *(forward_return(h).alias(f"fwd_{h}") for h in forward),
    )
    extra = tuple(f"fwd_{h}" for h in forward if h not in FORWARD_HORIZONS)
    return staged.select(
        "*", (-F.col("ret_5")).alias("rev_5"), volatility_20().alias("vol_20")
    ).select(*GOLD_COLUMNS, *extra)
