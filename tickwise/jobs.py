"""One function per named job: ``job(spark, root, **params) -> DataFrame``.

``root`` is a folder holding the stored tables (``<root>/<table>.parquet``,
see ``tickwise.sources.tables``). Each job reads whole tables, runs the
operators with the parameters below and returns the result lazily; jobs that
publish tables return what they wrote. Give those a ``lake`` folder to work on
lasting tables: a rerun then publishes a new version in place of the last, a pull
or holdout read that is already there is refused, and a stream resumes where it
stopped. Without one, each call writes to a fresh run folder under the session's
shared lake folder (``tickwise.session.lake_dir``).

Defaults: the research holdout is 2023-01-01, the benchmark fund is XQBMK,
loads start from 2004-01-01 and ``today`` is 2026-09-21.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.dates import pull_id_for
from tickwise.operators import audits, calendar, coverage, features, index_effects, loads, membership, quality
from tickwise.operators import research, signals, symbols, sync, vendor
from tickwise.operators.dedup import dedup_latest_actions as _dedup_actions
from tickwise.operators.dedup import dedup_latest_bars as _dedup_bars
from tickwise.plans import gold as gold_plans
from tickwise.plans import prices as price_plans
from tickwise.plans import studies, tables as table_plans, universe as universe_plans
from tickwise.session import checkpoint_dir, run_dir
from tickwise.sources import pages
from tickwise.sources.landing import publish_table
from tickwise.sources.tables import Tables, table_path
from tickwise.streaming import streams

HOLDOUT = "2023-01-01"
BENCHMARK = "XQBMK"
HISTORY_START = "2004-01-01"
TODAY = "2026-09-21"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


# --- landing zone and current tables -------------------------------------


def dedup_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current landed row per (ticker, date): the latest pull wins."""
    return _dedup_bars(_t(spark, root).price_pulls)


def dedup_latest_actions(spark: SparkSession, root: str) -> DataFrame:
    """Current corporate action per (ticker, date, action_type)."""
    return _dedup_actions(_t(spark, root).action_pulls)


def latest_pull(spark: SparkSession, root: str) -> DataFrame:
    """Today's constituent list: every row of the newest universe pull."""
    return membership.latest_pull(_t(spark, root).index_constituents)


def latest_price_dates(spark: SparkSession, root: str) -> DataFrame:
    """High-water mark per ticker over all pulls."""
    return coverage.latest_price_dates(_t(spark, root).price_pulls)


def compact_pulls(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Publish the current rows as one compacted table, clustered by ticker and date."""
    return table_plans.compact_pulls(_t(spark, root).price_pulls, run_dir(spark, "compact_pulls", lake))


def build_bronze(spark: SparkSession, root: str, loaded_at: str = "2026-09-21T00:00:00Z", lake: str | None = None) -> DataFrame:
    """Publish every landed price row with its source path and load time."""
    return table_plans.build_bronze(_t(spark, root).price_pulls, run_dir(spark, "build_bronze", lake), loaded_at)


def build_silver(spark: SparkSession, root: str, run_pull_id: str | None = None, lake: str | None = None) -> DataFrame:
    """Publish silver bars, silver actions and the quality table."""
    t = _t(spark, root)
    return table_plans.build_silver(t.price_pulls, t.action_pulls, t.sessions, run_dir(spark, "build_silver", lake), run_pull_id)


def clean_bars(spark: SparkSession, root: str, move: float = 0.5, lake: str | None = None) -> DataFrame:
    """Current bars without vendor errors and price glitches; the rejected ones are published with their reasons."""
    t = _t(spark, root)
    return table_plans.clean_bars(t.price_pulls, t.sessions, run_dir(spark, "clean_bars", lake), move)


def build_gold_features(spark: SparkSession, root: str, holdout: str = HOLDOUT, lake: str | None = None) -> DataFrame:
    """Publish the gold feature table for sessions before the holdout."""
    t = _t(spark, root)
    return table_plans.build_gold_features(t.price_pulls, t.sessions, run_dir(spark, "build_gold_features", lake), holdout)


def update_gold_features(
    spark: SparkSession, root: str, since: str | None = None, holdout: str = HOLDOUT, lake: str | None = None
) -> DataFrame:
    """Take new pulls into the gold feature table, computing only tickers whose bars changed; returns the changes."""
    t = _t(spark, root)
    return gold_plans.update_gold_features(t.price_pulls, t.sessions, run_dir(spark, "gold", lake), since, holdout)


def refresh_lakehouse(spark: SparkSession, root: str, holdout: str = HOLDOUT, lake: str | None = None) -> DataFrame:
    """Bring bronze, silver and gold tables up to date with the landing zone in one commit; returns what each holds."""
    t = _t(spark, root)
    out = run_dir(spark, "lakehouse", lake)
    return table_plans.refresh_lakehouse(t.price_pulls, t.action_pulls, t.sessions, out, _now(), holdout)


# --- audits and coverage -------------------------------------------------


def pull_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close or volume changed between consecutive pulls of one provider: an audit of vendor restatements."""
    return audits.pull_restatements(_t(spark, root).price_pulls)


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and ticker, the number, date range and largest close change of restated bars."""
    return audits.restatement_impact(_t(spark, root).price_pulls)


def pull_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, ticker and date coverage of every landed pull, and how many of its keys were new rather than re-fetched."""
    return audits.pull_summary(_t(spark, root).price_pulls)


def partial_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Pulls whose price files landed but whose run never logged them: runs stopped before the end."""
    t = _t(spark, root)
    return audits.partial_pulls(t.price_pulls, t.ingest_log)


def log_landed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the ingest log's ok row counts disagree with the rows actually landed."""
    t = _t(spark, root)
    return audits.log_landed_reconciliation(t.ingest_log, t.price_pulls)


def ingest_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Price-load log entries per status (ok, empty, error)."""
    return audits.ingest_status_counts(_t(spark, root).ingest_log)


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The 20 tickers with the most current bars, with their first and last dates."""
    return coverage.history_coverage(_t(spark, root).price_pulls)


def sector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with data and current bar count per sector of today's constituent list."""
    t = _t(spark, root)
    return coverage.sector_coverage(t.price_pulls, t.index_constituents)


def pit_panel(spark: SparkSession, root: str) -> DataFrame:
    """Current bars kept only on days their ticker was an index member, each bar once."""
    t = _t(spark, root)
    return coverage.pit_panel(t.price_pulls, t.index_changes, t.index_constituents)


def pit_sector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sector coverage counting each current bar once and only on member days."""
    t = _t(spark, root)
    return coverage.pit_sector_coverage(t.price_pulls, t.index_changes, t.index_constituents)


def approx_tickers_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based count of tickers with data per sector, without an exact distinct."""
    t = _t(spark, root)
    return coverage.approx_tickers_by_sector(t.price_pulls, t.index_constituents)


def approx_return_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate decile breakpoints of one-session returns on every session."""
    t = _t(spark, root)
    return coverage.approx_return_deciles(t.price_pulls, t.sessions)


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """Close and adjusted close on each ticker's last bar of every calendar month."""
    return coverage.month_end_close(_t(spark, root).price_pulls)


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month returns from month-end adjusted closes."""
    return coverage.monthly_returns(_t(spark, root).price_pulls)


def stale_prices(spark: SparkSession, root: str, as_of: str = "2026-09-18", max_lag: int = 5) -> DataFrame:
    """Current constituents whose history stops more than ``max_lag`` sessions before ``as_of``, or that have none."""
    t = _t(spark, root)
    return coverage.stale_prices(t.price_pulls, t.index_constituents, t.sessions, as_of, max_lag)


def survivorship_report(spark: SparkSession, root: str, since: str = HISTORY_START) -> DataFrame:
    """Historical members with and without any priced bar, and the share missing."""
    t = _t(spark, root)
    return coverage.survivorship_report(t.price_pulls, t.index_changes, t.index_constituents, since)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive sessions without a current bar inside each ticker's history."""
    t = _t(spark, root)
    return calendar.coverage_gaps(t.price_pulls, t.sessions)


def align_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's current bars on the exchange calendar, gaps flagged, adjusted close carried forward."""
    t = _t(spark, root)
    return calendar.align_calendar(t.price_pulls, t.sessions)


def dq_results(spark: SparkSession, root: str, run_pull_id: str | None = None, lake: str | None = None) -> DataFrame:
    """Quality table, published under the run's pull id."""
    t = _t(spark, root)
    return table_plans.write_dq_results(t.price_pulls, t.sessions, run_dir(spark, "dq_results", lake), run_pull_id)


def adjustment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Dividend and split factors per current bar, recomputed from current actions and closes."""
    t = _t(spark, root)
    return quality.adjustment_factors(t.price_pulls, t.action_pulls)


def adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """Current bars with total-return and as-traded closes recomputed from actions."""
    t = _t(spark, root)
    return quality.adjusted_history(t.price_pulls, t.action_pulls)


def adj_close_check(spark: SparkSession, root: str, tol: float = 0.001) -> DataFrame:
    """Bars whose vendor adjusted close disagrees with close times the recomputed dividend factor."""
    t = _t(spark, root)
    return quality.adj_close_check(t.price_pulls, t.action_pulls, tol)


# --- features --------------------------------------------------------------


def trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over the last 1, 5, 20, 60 and 252 sessions."""
    t = _t(spark, root)
    return features.trailing_returns(t.price_pulls, t.sessions)


def momentum_12_1(spark: SparkSession, root: str) -> DataFrame:
    """12-1 momentum: the return from 252 to 21 sessions ago."""
    t = _t(spark, root)
    return features.momentum(t.price_pulls, t.sessions)


def short_term_reversal(spark: SparkSession, root: str) -> DataFrame:
    """Short-term reversal: the negated 5-session return."""
    t = _t(spark, root)
    return features.short_term_reversal(t.price_pulls, t.sessions)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised volatility of daily returns over 20 sessions."""
    t = _t(spark, root)
    return features.rolling_volatility(t.price_pulls, t.sessions)


def rolling_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume over the last 20 sessions."""
    t = _t(spark, root)
    return features.rolling_volume(t.price_pulls, t.sessions)


def abnormal_volume(spark: SparkSession, root: str) -> DataFrame:
    """Today's volume over the mean of the previous 20 sessions."""
    t = _t(spark, root)
    return features.abnormal_volume_table(t.price_pulls, t.sessions)


def distance_from_high(spark: SparkSession, root: str) -> DataFrame:
    """Distance of the adjusted close from its 252-session high."""
    t = _t(spark, root)
    return features.distance_from_high_table(t.price_pulls, t.sessions)


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown of the adjusted close from its running maximum."""
    t = _t(spark, root)
    return features.drawdown_table(t.price_pulls, t.sessions)


def forward_returns(spark: SparkSession, root: str, holdout: str = HOLDOUT) -> DataFrame:
    """Returns over the next 1, 5 and 21 sessions, never reading the holdout."""
    t = _t(spark, root)
    return features.forward_returns(t.price_pulls, t.sessions, holdout)


def holdout_gate(
    spark: SparkSession, root: str, holdout: str = HOLDOUT, hypothesis: str | None = None, lake: str | None = None
) -> DataFrame:
    """The research view: calendar-aligned bars before the holdout. Naming a
    ``hypothesis`` asks for all dates; that read is logged, and refused if the
    log of ``lake`` already has one."""
    t = _t(spark, root)
    log = run_dir(spark, "holdout_access_log", lake) if hypothesis else None
    return studies.research_view(t.price_pulls, t.sessions, holdout, hypothesis, log)


# --- universe --------------------------------------------------------------


def canonicalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every raw ticker spelling seen, with its canonical ticker and vendor symbol."""
    t = _t(spark, root)
    return symbols.canonicalize_symbols(t.index_changes, t.index_constituents, t.fetch_requests)


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """Single add and remove events from the latest change log."""
    return membership.change_events(membership.latest_pull(_t(spark, root).index_changes))


def build_membership(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time membership intervals replayed from the latest change log."""
    t = _t(spark, root)
    return membership.build_membership(t.index_changes, t.index_constituents)


def members_on(spark: SparkSession, root: str, on: str = "2024-06-28") -> DataFrame:
    """Index members on date ``on``."""
    return membership.members_on(build_membership(spark, root), on)


def active_since(spark: SparkSession, root: str, since: str = HISTORY_START) -> DataFrame:
    """Every ticker that was a member on or after ``since``; refuses to run
    without a constituent snapshot, since the answer would be silently empty."""
    t = _t(spark, root)
    if t.index_constituents.isEmpty():
        raise ValueError("no index constituent snapshot has been landed")
    return membership.active_since(membership.build_membership(t.index_changes, t.index_constituents), since)


def universe_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the latest universe pull: constituents, change log and membership intervals."""
    t = _t(spark, root)
    return membership.universe_summary(t.index_changes, t.index_constituents)


def membership_changes_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Additions, removals and interval starts, ends and uncertain ones per year."""
    t = _t(spark, root)
    return membership.membership_changes_by_year(t.index_changes, t.index_constituents)


def universe_daily_counts(
    spark: SparkSession, root: str, date_from: str = "0001-01-01", date_to: str = "9999-12-31"
) -> DataFrame:
    """Members and uncertain members on every session of the calendar, or of a
    date range."""
    t = _t(spark, root)
    iv = membership.build_membership(t.index_changes, t.index_constituents)
    return membership.universe_daily_counts(iv, t.sessions, date_from, date_to)


def sector_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated sector and sub-industry of every constituent, from the successive snapshots of the list."""
    return membership.sector_history(_t(spark, root).index_constituents)


def resolve_renames(spark: SparkSession, root: str) -> DataFrame:
    """The likely new ticker of members that were never removed, yet are no longer listed."""
    t = _t(spark, root)
    return membership.resolve_renames(t.index_changes, t.index_constituents, t.price_pulls)


def compare_providers(spark: SparkSession, root: str, tol: float = 0.001) -> DataFrame:
    """Missing days and differing prices between any two providers of a ticker."""
    return coverage.compare_providers(_t(spark, root).price_pulls, tol)


def member_price_coverage(spark: SparkSession, root: str, since: str = "2004-01-01") -> DataFrame:
    """How much of the index has prices in each year."""
    t = _t(spark, root)
    return coverage.member_price_coverage(t.price_pulls, t.sessions, t.index_changes, t.index_constituents, since)


def extract_constituents(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Constituent rows parsed from every archived constituents page. Publishes
    ``rejected_pages`` with the columns that each page without rows lacks."""
    archived = _t(spark, root).universe_pages.filter(F.col("kind") == "constituents")
    rows = _materialised(pages.table_rows(archived))
    rejected = pages.rejected_constituent_pages(archived, rows)
    publish_table(rejected, f"{run_dir(spark, 'extract_constituents', lake)}/rejected_pages")
    return pages.constituents_from_rows(rows)


def extract_changes(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Change rows parsed from every archived change-log page. Publishes
    ``page_report``: whether each page has a change table, and how many of its
    rows were dropped for their dates."""
    archived = _t(spark, root).universe_pages.filter(F.col("kind") == "changes")
    rows = _materialised(pages.table_rows(archived))
    report = pages.change_page_report(archived, rows)
    publish_table(report, f"{run_dir(spark, 'extract_changes', lake)}/page_report")
    return pages.changes_from_rows(rows)


def load_universe(spark: SparkSession, root: str, pulled_at: str | None = None, lake: str | None = None) -> DataFrame:
    """Land constituents, changes and membership for every archived universe pull."""
    out = run_dir(spark, "load_universe", lake)
    return universe_plans.load_universe(_t(spark, root).universe_pages, out, pulled_at or _now())


# --- loads -----------------------------------------------------------------


def flatten_bars(spark: SparkSession, root: str) -> DataFrame:
    """Canonical daily bars from the wide vendor download, mapped back to requested tickers."""
    t = _t(spark, root)
    return vendor.flatten_bars(t.vendor_drop, t.fetch_requests)


def extract_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividend and split events from the vendor download."""
    t = _t(spark, root)
    return vendor.extract_actions(t.vendor_drop, t.fetch_requests)


def missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Requested tickers the vendor returned no priced row for."""
    t = _t(spark, root)
    return vendor.missing_tickers(t.vendor_drop, t.fetch_requests)


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest log rows the download would produce, per requested ticker."""
    t = _t(spark, root)
    return vendor.ingest_outcomes(t.vendor_drop, t.fetch_requests)


def plan_incremental(
    spark: SparkSession, root: str, start: str = HISTORY_START, today: str = TODAY, mode: str = "incremental"
) -> DataFrame:
    """Fetch start per requested ticker for a load in ``mode``."""
    t = _t(spark, root)
    return loads.plan_incremental(t.price_pulls, t.fetch_requests, start, today, mode)


def fetch_batches(
    spark: SparkSession, root: str, start: str = HISTORY_START, today: str = TODAY,
    mode: str = "incremental", batch_size: int = 100,
) -> DataFrame:
    """The load plan cut into vendor calls of at most ``batch_size`` tickers per fetch start."""
    checkpoint_dir(spark)
    return loads.fetch_batches(plan_incremental(spark, root, start, today, mode), batch_size)


def split_repull(spark: SparkSession, root: str, start: str = HISTORY_START, today: str = TODAY) -> DataFrame:
    """Tickers whose download shows a split since their fetch start and must be reloaded in full."""
    t = _t(spark, root)
    return loads.split_repull(t.price_pulls, t.fetch_requests, t.vendor_drop, start, today)


def load_prices_full(
    spark: SparkSession, root: str, provider: str = "vendor", pulled_at: str = "2026-09-21T06:15:34Z", lake: str | None = None
) -> DataFrame:
    """Land the vendor download as a new pull, with actions and the ingest log."""
    t = _t(spark, root)
    when = datetime.strptime(pulled_at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    return price_plans.load_prices_full(
        t.vendor_drop, t.fetch_requests, run_dir(spark, "load_prices_full", lake), provider, pull_id_for(when), pulled_at
    )


def load_prices_incremental(
    spark: SparkSession, root: str, provider: str = "vendor", pulled_at: str = "2026-09-21T06:15:34Z",
    start: str = HISTORY_START, today: str = TODAY, end: str | None = None, lake: str | None = None,
) -> DataFrame:
    """The daily load: land what is new of each ticker, and tickers with a new split in full."""
    t = _t(spark, root)
    when = datetime.strptime(pulled_at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    return price_plans.load_prices(
        t.vendor_drop, t.fetch_requests, t.price_pulls, run_dir(spark, "load_prices_incremental", lake),
        provider, pull_id_for(when), pulled_at, "incremental", start, today, end,
    )


def load_all(
    spark: SparkSession, root: str, provider: str = "vendor", pulled_at: str = "2026-09-21T06:15:34Z", mode: str = "full",
    start: str = HISTORY_START, today: str = TODAY, end: str | None = None, tickers: DataFrame | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Land the index universe and the prices of all its tickers as one pull; returns the run's log."""
    t = _t(spark, root)
    when = datetime.strptime(pulled_at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    return price_plans.load_all(
        t.universe_pages, t.vendor_drop, t.price_pulls, run_dir(spark, "load_all", lake),
        provider, pull_id_for(when), pulled_at, mode, start, today, end, tickers,
    )


def sync_landing_zone(
    spark: SparkSession, root: str, volume_root: str = "/volumes/research/landing", lake: str | None = None
) -> DataFrame:
    """Files to copy from the local landing zone to the remote volume, with target
    paths. Publishes ``skipped`` (how many files are there already) and
    ``target_dirs`` (folders to create first)."""
    inventory = _t(spark, root).file_inventory
    plan, out = sync.sync_plan(inventory, volume_root), run_dir(spark, "sync_landing_zone", lake)
    publish_table(sync.sync_skipped(inventory), f"{out}/skipped")
    publish_table(sync.sync_target_dirs(plan), f"{out}/target_dirs")
    return plan


# --- research ----------------------------------------------------------------


def _research_inputs(spark: SparkSession, root: str):
    t = _t(spark, root)
    return t.price_pulls, t.sessions, t.index_changes, t.index_constituents


def cross_sectional_ranks(spark: SparkSession, root: str, signal: str = "mom_12_1") -> DataFrame:
    """Per-date deciles and percent ranks of ``signal`` among index members."""
    return research.cross_sectional_ranks(*_research_inputs(spark, root), signal=signal)


def decile_spread(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21, holdout: str = HOLDOUT
) -> DataFrame:
    """Per formation date, top-minus-bottom decile mean forward return among members."""
    return research.decile_spread(*_research_inputs(spark, root), signal=signal, horizon=horizon, holdout=holdout)


def spread_stats(spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21) -> DataFrame:
    """Count, mean, median and hit rate of the daily decile spreads."""
    return research.spread_stats(decile_spread(spark, root, signal, horizon))


def _materialised(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate read several times (daily spreads, the
    ranked cross-section) so its lineage is computed once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def newey_west_t(spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21) -> DataFrame:
    """Newey-West t of the mean spread with lag ``horizon - 1``."""
    return research.newey_west(_materialised(decile_spread(spark, root, signal, horizon)), horizon - 1)


def yearly_stability(spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21) -> DataFrame:
    """Spread statistics per calendar year."""
    return research.yearly_stability(decile_spread(spark, root, signal, horizon))


def sector_spread(spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21) -> DataFrame:
    """Spread statistics computed within each sector of today's list."""
    return research.sector_spread(*_research_inputs(spark, root), signal=signal, horizon=horizon)


def sector_neutral_spread(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21, holdout: str = HOLDOUT
) -> DataFrame:
    """Per formation date, the decile spread of the signal demeaned within sector."""
    return research.sector_neutral_spread(
        *_research_inputs(spark, root), signal=signal, horizon=horizon, holdout=holdout
    )


def walk_forward(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21, train_years: int = 5
) -> DataFrame:
    """Spread statistics on rolling training years and the following test year."""
    spreads = _materialised(decile_spread(spark, root, signal, horizon))
    return research.walk_forward(spreads, _t(spark, root).sessions, horizon, train_years)


def placebo_test(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21, k: int = 1000
) -> DataFrame:
    """How often within-date shuffles of the signal give a spread as extreme as the real one."""
    ranked = research.ranked_panel(*_research_inputs(spark, root), signal, horizon, HOLDOUT)
    return research.placebo_test(_materialised(ranked.select("date", "decile", "fwd")), k=k)


def portfolio_returns(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21,
    cost: float = 0.001, benchmark: str = BENCHMARK,
) -> DataFrame:
    """Equal-weight top-decile portfolio rebalanced every ``horizon`` sessions, net of costs, against the benchmark."""
    prices, sessions, changes, constituents = _research_inputs(spark, root)
    ranked = _materialised(
        research.ranked_panel(prices, sessions, changes, constituents, signal, horizon, HOLDOUT).select(
            "ticker", "date", "decile", "fwd"
        )
    )
    bench = research.signal_panel(prices.filter(F.col("ticker") == benchmark), sessions, HOLDOUT, horizon)
    bench_fwd = bench.select("date", F.col(f"fwd_{horizon}").alias("fwd"))
    return research.portfolio_returns(ranked, sessions, bench_fwd, horizon, HOLDOUT, cost)


def benchmark_buy_and_hold(
    spark: SparkSession, root: str, benchmark: str = BENCHMARK, date_from: str = "0001-01-01", holdout: str = HOLDOUT
) -> DataFrame:
    """Buy-and-hold equity curve and drawdown of the benchmark fund before the holdout."""
    t = _t(spark, root)
    return research.benchmark_buy_and_hold(t.price_pulls, t.sessions, benchmark, date_from, holdout)


def turnover_by_decile(
    spark: SparkSession, root: str, signal: str = "mom_12_1", horizon: int = 21
) -> DataFrame:
    """How much each decile's membership changes between consecutive formation dates."""
    ranked = research.ranked_panel(*_research_inputs(spark, root), signal, horizon, HOLDOUT)
    return research.turnover_by_decile(_materialised(ranked.select("date", "decile", "ticker")))


def combine_signals(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean of per-date percent ranks of momentum and reversal among members."""
    return research.combine_signals(*_research_inputs(spark, root))


def signal_screen(spark: SparkSession, root: str, holdout: str = HOLDOUT) -> DataFrame:
    """Every gold feature tested as a signal at every horizon, corrected for the number of tests."""
    return signals.signal_screen(_materialised(signals.spreads_of_signals(*_research_inputs(spark, root), holdout=holdout)))


def learned_signal(spark: SparkSession, root: str, holdout: str = HOLDOUT) -> DataFrame:
    """Signals combined with weights learned on past years only, tested on each following year."""
    ranked = _materialised(signals.ranked_signals(*_research_inputs(spark, root), holdout=holdout))
    return signals.learned_signal(ranked, _t(spark, root).sessions)


def survivorship_return_gap(spark: SparkSession, root: str, holdout: str = HOLDOUT) -> DataFrame:
    """Yearly returns of an index of each day's members and of one of today's members."""
    return index_effects.survivorship_return_gap(*_research_inputs(spark, root), holdout=holdout)


def index_change_effect(
    spark: SparkSession, root: str, w: int = 20, benchmark: str = BENCHMARK, holdout: str = HOLDOUT
) -> DataFrame:
    """Mean return above the benchmark on each session around index additions and removals."""
    return index_effects.index_change_effect(*_research_inputs(spark, root), benchmark=benchmark, w=w, holdout=holdout)


def conditional_double_sort(spark: SparkSession, root: str) -> DataFrame:
    """Members bucketed by volatility, then by momentum within each volatility bucket."""
    return research.conditional_double_sort(*_research_inputs(spark, root))


def momentum_study(spark: SparkSession, root: str, shuffles: int = 1000, lake: str | None = None) -> DataFrame:
    """The pre-registered momentum test: spread statistics, Newey-West t (lag 20) and placebo p-value."""
    return studies.momentum_study(*_research_inputs(spark, root), run_dir(spark, "momentum_study", lake), shuffles=shuffles)


def reversal_study(spark: SparkSession, root: str, shuffles: int = 1000, lake: str | None = None) -> DataFrame:
    """The pre-registered reversal test: spread statistics, Newey-West t (lag 4) and placebo p-value."""
    return studies.reversal_study(*_research_inputs(spark, root), run_dir(spark, "reversal_study", lake), shuffles=shuffles)


def holdout_evaluation(
    spark: SparkSession, root: str, hypothesis: str = "momentum", lake: str | None = None
) -> DataFrame:
    """The flagged holdout read of one hypothesis. It is logged, and refused if
    the log of ``lake`` already has one."""
    log = run_dir(spark, "holdout_access_log", lake)
    return studies.holdout_evaluation(*_research_inputs(spark, root), access_log=log, hypothesis=hypothesis)


# --- streams -----------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str, lake: str | None) -> tuple[str, str]:
    base = run_dir(spark, job, lake)
    return f"{base}/table", f"{base}/checkpoint"


def stream_latest_bars(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current bars kept up to date as landed price files arrive."""
    state, ckpt = _stream_dirs(spark, "stream_latest_bars", lake)
    return streams.stream_latest_bars(spark, table_path(root, "price_pulls"), state, ckpt)


def stream_high_water(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Running high-water mark per ticker as landed price files arrive."""
    table, ckpt = _stream_dirs(spark, "stream_high_water", lake)
    return streams.stream_high_water(spark, table_path(root, "price_pulls"), table, ckpt)


def stream_ingest_status(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Running counts of ingest log entries per dataset and status."""
    table, ckpt = _stream_dirs(spark, "stream_ingest_status", lake)
    return streams.stream_ingest_status(spark, table_path(root, "ingest_log"), table, ckpt)


def stream_dq_alerts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Row-level quality alerts on landed bars as they arrive, each emitted once."""
    sink, ckpt = _stream_dirs(spark, "stream_dq_alerts", lake)
    return streams.stream_dq_alerts(spark, table_path(root, "price_pulls"), sink, ckpt)
