"""Land a vendor download as a new pull of bars and actions, with its log, alone
or together with the index universe that says which tickers to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.symbols import vendor_symbol
from tickwise.operators.loads import MODES, plan_incremental
from tickwise.operators.membership import active_since
from tickwise.operators.vendor import actions_of, bars_of, mapped_rows, outcomes, priced_rows
from tickwise.plans.universe import land_newest_universe
from tickwise.schemas import ACTION_PULLS, INGEST_LOG, INGEST_LOG_VALUES, PRICE_PULLS, VENDOR_DROP
from tickwise.sources.landing import Landing, scan_dataset

BAR_COLUMNS = (
    "provider", "pull_id", "pulled_at", "ticker", "source_symbol", "date",
    "open", "high", "low", "close", "adj_close", "volume",
)


def _stamp(provider: str, pull_id: str, pulled_at: str) -> dict[str, F.Column]:
    return {
        "provider": F.lit(provider),
        "pull_id": F.lit(pull_id),
        "pulled_at": F.lit(pulled_at).cast("timestamp"),
    }


def _write(rows: DataFrame, tickers: DataFrame, landing: Landing, stamp: dict[str, F.Column]) -> DataFrame:
    """Write the bars and actions of mapped download ``rows`` and return the log
    of ``tickers``, which is counted from the written files.

    Landed rows name the part of the download they came from as their
    ``source_file``, so that overlapping parts have an order of precedence.
    """
    rows = rows.withColumn("source_file", F.concat_ws("/", "drop_id", F.lpad(F.col("batch_no").cast("string"), 6, "0")))
    bars = bars_of(rows, "source_file").withColumns(stamp).select(*BAR_COLUMNS, "source_file")
    landing.write(bars.sortWithinPartitions("ticker", "date"), "prices")
    landing.write(actions_of(rows).drop("drop_id").withColumns(stamp), "corporate_actions")
    landed, actions = landing.written("prices", PRICE_PULLS), landing.written("corporate_actions", ACTION_PULLS)
    return outcomes(landed, actions, tickers, keys=("ticker",))


def _land(
    rows: DataFrame, tickers: DataFrame, lake_root: str, provider: str, pull_id: str, pulled_at: str
) -> DataFrame:
    """Land the bars, actions and log of ``rows`` as one pull; returns the bars."""
    landing, stamp = Landing(rows.sparkSession, lake_root), _stamp(provider, pull_id, pulled_at)
    landing.refuse_landed(provider, pull_id)
    landing.write(_write(rows, tickers, landing, stamp).withColumns(stamp), "_ingest_log")
    landing.commit([(provider, pull_id)])
    return landing.written("prices", PRICE_PULLS).select(*BAR_COLUMNS)


def load_prices_full(
    drop: DataFrame,
    requests: DataFrame,
    lake_root: str,
    provider: str,
    pull_id: str,
    pulled_at: str,
) -> DataFrame:
    """Land the download under one new pull and log every requested ticker.

    Bars and actions go to ``prices`` and ``corporate_actions``; the log goes
    to ``_ingest_log`` even when nothing lands, with one row per ticker, which
    is an error only if no part of the download has a bar of it. An existing
    pull id is refused before anything is written. Returns the landed bars.
    """
    return _land(mapped_rows(drop, requests), requests, lake_root, provider, pull_id, pulled_at)


def due_rows(rows: DataFrame, plan: DataFrame, start: str, end: str) -> DataFrame:
    """The mapped download rows that a load lands: one per ticker and date.

    A ticker in ``plan`` gets its bars from its fetch start up to, but not
    including, ``end``. With a split among them its older prices are out of date,
    so it gets them from ``start`` if that is earlier. Where several rows give a
    day, the latest drop wins, then the latest time, then the greatest values.
    """
    rows = rows.withColumn("_date", F.to_date("ts")).filter(F.col("_date") < F.lit(end).cast("date"))
    splits = (
        actions_of(rows)
        .filter(F.col("action_type") == "split")
        .join(plan, "ticker")
        .filter(F.col("date") >= F.col("fetch_start"))
        .select("ticker", F.lit(start).cast("date").alias("_reload"))
        .distinct()
    )
    window = plan.join(splits, "ticker", "left").select("ticker", F.least("fetch_start", "_reload").alias("_from"))
    values = [c for c in VENDOR_DROP.fieldNames() if c not in ("drop_id", "ts")]
    latest = Window.partitionBy("ticker", "_date").orderBy(*(F.col(c).desc() for c in ("drop_id", "ts", *values)))
    due = rows.join(window, "ticker").filter(F.col("_date") >= F.col("_from"))
    return due.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").drop("_rank", "_date", "_from")


def load_prices(
    drop: DataFrame,
    requests: DataFrame,
    prices: DataFrame,
    lake_root: str,
    provider: str,
    pull_id: str,
    pulled_at: str,
    mode: str = "incremental",
    start: str = "2004-01-01",
    today: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Full or incremental load of a download into one new pull.

    Full mode lands every bar. Incremental mode lands what is new of each
    requested ticker since its last bar in ``prices``, with a week of overlap,
    and the whole history of tickers with a new split (see :func:`due_rows`);
    ``end`` defaults to ``today``. Tickers that are up to date land nothing and
    are not logged; all others are. Returns the landed bars.
    """
    if mode == "full":
        return load_prices_full(drop, requests, lake_root, provider, pull_id, pulled_at)
    if mode != "incremental":
        raise ValueError(f"unknown load mode {mode!r}; expected 'full' or 'incremental'")
    if today is None:
        raise ValueError("an incremental load needs today's date")
    plan = plan_incremental(prices, requests, start, today, "incremental")
    return _land(due_rows(mapped_rows(drop, requests), plan, start, end or today), plan, lake_root, provider, pull_id, pulled_at)


def read_ingest_log(spark: SparkSession, lake_root: str) -> DataFrame:
    return scan_dataset(spark, lake_root, "_ingest_log", INGEST_LOG)


def load_all(
    pages: DataFrame,
    drop: DataFrame,
    prices: DataFrame,
    lake_root: str,
    provider: str,
    pull_id: str,
    pulled_at: str,
    mode: str = "full",
    start: str = "2004-01-01",
    today: str = "2026-09-21",
    end: str | None = None,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Load the index universe and then the prices of its tickers as one pull.

    The universe comes from the newest pages with a constituent list and a change
    log; without any the load fails. Prices are loaded for every ticker that was a
    member after ``start``, from all parts of the download that hold its vendor
    symbol: all dates in full mode, and what is new since its last bar in
    ``prices`` in incremental mode (see :func:`due_rows`). An explicit ``tickers``
    table skips the universe. Nothing of the pull can be read before all of it is
    written, so a load that broke off can be repeated with the same ``pull_id``.
    Returns the ingest log of the run.
    """
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    spark = drop.sparkSession
    landing, stamp = Landing(spark, lake_root), _stamp(provider, pull_id, pulled_at)
    landing.refuse_landed(provider, pull_id)
    log = spark.createDataFrame([], ", ".join(f"{name} {kind.simpleString()}" for name, kind in INGEST_LOG_VALUES))
    if tickers is None:
        membership, log = land_newest_universe(pages, landing, provider, pull_id, pulled_at)
        tickers = active_since(membership, start)
    wanted = tickers.select("ticker", vendor_symbol("ticker").alias("symbol")).distinct()
    plan = plan_incremental(prices, wanted, start, today, mode)
    due = due_rows(priced_rows(drop).join(wanted, "symbol"), plan, start, end or today)
    log = log.unionByName(_write(due, plan, landing, stamp))
    landing.write(log.withColumns(stamp), "_ingest_log")
    landing.commit([(provider, pull_id)])
    return landing.written("_ingest_log", INGEST_LOG).select(*(name for name, _ in INGEST_LOG_VALUES))
