"""Pre-registered signal studies and the locked holdout.

A study ranks a signal among index members per date, measures the decile
spread of forward returns and reports its mean, median, hit rate, Newey-West
t and a placebo p-value. Sessions on or after the holdout date are filtered at
the scan, so a study never reads them. Reading the holdout is a separate,
flagged evaluation recorded in an access log; a second request for the same
hypothesis is refused.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators import research as R
from tickwise.operators.calendar import align_calendar
from tickwise.session import checkpoint_dir
from tickwise.sources.landing import claim, path_exists, publish_table

HYPOTHESES = {
    # name: (signal, forward horizon in sessions, Newey-West lag)
    "momentum": ("mom_12_1", 21, 20),
    "reversal": ("rev_5", 5, 4),
}

ACCESS_LOG = T.StructType(
    [
        T.StructField("hypothesis", T.StringType()),
        T.StructField("holdout", T.DateType()),
        T.StructField("read_at", T.TimestampType()),
    ]
)


def signal_study(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    out_root: str,
    signal: str,
    horizon: int,
    lag: int,
    shuffles: int = 1000,
    holdout: str = "2023-01-01",
    seed: int = 20240101,
) -> DataFrame:
    """One-row summary of a study; per-date spreads and per-year stability
    are written beside it. The ranked cross-section is checkpointed once and
    feeds the spreads and the placebo shuffles."""
    checkpoint_dir(prices.sparkSession)
    ranked = R.ranked_panel(prices, sessions, changes, constituents, signal, horizon, holdout)
    ranked = ranked.select("ticker", "date", "decile", "fwd").checkpoint(eager=True)
    spreads = R.spreads_from_ranked(ranked, "fwd").select(
        "date", "n_names", "top_mean", "bottom_mean", "spread", "missing_fwd"
    )
    publish_table(spreads, f"{out_root}/spreads_{signal}_{horizon}")
    publish_table(R.yearly_stability(spreads), f"{out_root}/yearly_{signal}_{horizon}")
    stats = R.spread_stats(spreads)
    nw = R.newey_west(spreads, lag).select("nw_t")
    placebo = R.placebo_test(ranked, k=shuffles, seed=seed).select(F.col("p_value").alias("placebo_p"))
    return stats.crossJoin(nw).crossJoin(placebo).select(
        F.col("n_dates").cast("long"), "mean_spread", "median_spread", "hit_rate", "nw_t", "placebo_p"
    )


def momentum_study(prices, sessions, changes, constituents, out_root: str, **kw) -> DataFrame:
    signal, horizon, lag = HYPOTHESES["momentum"]
    return signal_study(prices, sessions, changes, constituents, out_root, signal, horizon, lag, **kw)


def reversal_study(prices, sessions, changes, constituents, out_root: str, **kw) -> DataFrame:
    signal, horizon, lag = HYPOTHESES["reversal"]
    return signal_study(prices, sessions, changes, constituents, out_root, signal, horizon, lag, **kw)


def _record_access(spark: SparkSession, access_log: str, hypothesis: str, holdout: str) -> None:
    """Refuse a second flagged read of ``hypothesis``, else log this one. The first
    to create the hypothesis' claim file may read, so that of two readers at the same
    time one is refused."""
    if path_exists(spark, access_log):
        seen = spark.read.schema(ACCESS_LOG).parquet(access_log).filter(F.col("hypothesis") == hypothesis)
        if not seen.isEmpty():
            raise PermissionError(f"the holdout was already read for hypothesis {hypothesis!r}")
    if not claim(spark, f"{access_log}/_claims", hypothesis):
        raise PermissionError(f"the holdout was already read for hypothesis {hypothesis!r}")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame(
        [(hypothesis, datetime.strptime(holdout, "%Y-%m-%d").date(), now)], ACCESS_LOG
    )
    row.coalesce(1).write.mode("append").parquet(access_log)


def holdout_evaluation(
    prices: DataFrame,
    sessions: DataFrame,
    changes: DataFrame,
    constituents: DataFrame,
    access_log: str,
    hypothesis: str = "momentum",
    holdout: str = "2023-01-01",
) -> DataFrame:
    """The single flagged evaluation of ``hypothesis`` on formation dates on
    or after the holdout; features look back across the holdout boundary."""
    if hypothesis not in HYPOTHESES:
        raise ValueError(f"unknown hypothesis {hypothesis!r}; expected one of {sorted(HYPOTHESES)}")
    signal, horizon, lag = HYPOTHESES[hypothesis]
    _record_access(prices.sparkSession, access_log, hypothesis, holdout)
    ranked = R.ranked_panel(prices, sessions, changes, constituents, signal, horizon, holdout=None)
    spreads = R.spreads_from_ranked(ranked, "fwd").filter(F.col("date") >= F.lit(holdout).cast("date"))
    stats = R.spread_stats(spreads)
    nw = R.newey_west(spreads, lag).select("nw_t")
    return stats.crossJoin(nw).select(
        F.lit(hypothesis).alias("hypothesis"),
        F.col("n_dates").cast("long"),
        "mean_spread",
        "median_spread",
        "hit_rate",
        "nw_t",
    )


def research_view(
    prices: DataFrame,
    sessions: DataFrame,
    holdout: str = "2023-01-01",
    hypothesis: str | None = None,
    access_log: str | None = None,
) -> DataFrame:
    """The calendar-aligned bars researchers read.

    By default sessions on or after ``holdout`` are hidden and their bars are
    never read. A flagged read (``hypothesis`` and ``access_log`` given)
    returns every date and is logged; a second flagged read of the same
    hypothesis is refused.
    """
    if hypothesis is None:
        return align_calendar(prices, sessions, holdout=holdout)
    if access_log is None:
        raise ValueError("a flagged read needs an access log")
    _record_access(prices.sparkSession, access_log, hypothesis, holdout)
    return align_calendar(prices, sessions)
