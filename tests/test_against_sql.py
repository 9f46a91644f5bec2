"""Every job whose result SQL can state exactly, run next to its DuckDB SQL
on the sf0.01 tables."""

import pytest

from tickwise import jobs, jobs_sql
from tests.compare import assert_same_rows, duck
from tests.market import write_market

# job name -> SQL stating its result, for the jobs whose result SQL states exactly
SQL_OF_JOB = {
    "dedup_latest_bars": jobs_sql.DEDUP_LATEST_BARS,
    "dedup_latest_actions": jobs_sql.DEDUP_LATEST_ACTIONS,
    "latest_pull": jobs_sql.LATEST_CONSTITUENT_PULL,
    "compare_providers": jobs_sql.COMPARE_PROVIDERS,
    "member_price_coverage": jobs_sql.MEMBER_PRICE_COVERAGE,
    "latest_price_dates": jobs_sql.LATEST_PRICE_DATES,
    "compact_pulls": jobs_sql.COMPACT_PULLS,
    "build_bronze": jobs_sql.BRONZE_PRICES,
    "build_silver": jobs_sql.SILVER_BARS,
    "build_gold_features": jobs_sql.GOLD_FEATURES,
    "pull_restatements": jobs_sql.PULL_RESTATEMENTS,
    "pull_summary": jobs_sql.PULL_SUMMARY,
    "partial_pulls": jobs_sql.PARTIAL_PULLS,
    "log_landed_reconciliation": jobs_sql.LOG_LANDED_RECONCILIATION,
    "ingest_status_counts": jobs_sql.INGEST_STATUS_COUNTS,
    "history_coverage": jobs_sql.HISTORY_COVERAGE,
    "sector_coverage": jobs_sql.SECTOR_COVERAGE,
    "pit_panel": jobs_sql.PIT_PANEL,
    "pit_sector_coverage": jobs_sql.PIT_SECTOR_COVERAGE,
    "month_end_close": jobs_sql.MONTH_END_CLOSE,
    "monthly_returns": jobs_sql.MONTHLY_RETURNS,
    "stale_prices": jobs_sql.STALE_PRICES,
    "survivorship_report": jobs_sql.SURVIVORSHIP_REPORT,
    "coverage_gaps": jobs_sql.COVERAGE_GAPS,
    "align_calendar": jobs_sql.ALIGN_CALENDAR,
    "dq_results": jobs_sql.DQ_RESULTS,
    "adjustment_factors": jobs_sql.ADJUSTMENT_FACTORS,
    "adj_close_check": jobs_sql.ADJ_CLOSE_CHECK,
    "trailing_returns": jobs_sql.TRAILING_RETURNS,
    "momentum_12_1": jobs_sql.MOMENTUM_12_1,
    "short_term_reversal": jobs_sql.SHORT_TERM_REVERSAL,
    "rolling_volatility": jobs_sql.ROLLING_VOLATILITY,
    "rolling_volume": jobs_sql.ROLLING_VOLUME,
    "abnormal_volume": jobs_sql.ABNORMAL_VOLUME,
    "distance_from_high": jobs_sql.DISTANCE_FROM_HIGH,
    "drawdown": jobs_sql.DRAWDOWN,
    "forward_returns": jobs_sql.FORWARD_RETURNS,
    "holdout_gate": jobs_sql.HOLDOUT_GATE,
    "canonicalize_symbols": jobs_sql.CANONICAL_SYMBOLS,
    "change_events": jobs_sql.CHANGE_EVENTS,
    "build_membership": jobs_sql.MEMBERSHIP_INTERVALS,
    "members_on": jobs_sql.MEMBERS_ON,
    "active_since": jobs_sql.ACTIVE_SINCE,
    "universe_summary": jobs_sql.UNIVERSE_SUMMARY,
    "universe_daily_counts": jobs_sql.UNIVERSE_DAILY_COUNTS,
    "flatten_bars": jobs_sql.FLATTEN_BARS,
    "extract_actions": jobs_sql.EXTRACT_ACTIONS,
    "missing_tickers": jobs_sql.MISSING_TICKERS,
    "ingest_outcomes": jobs_sql.INGEST_OUTCOMES,
    "plan_incremental": jobs_sql.PLAN_INCREMENTAL,
    "fetch_batches": jobs_sql.FETCH_BATCHES,
    "split_repull": jobs_sql.SPLIT_REPULL,
    "load_prices_full": jobs_sql.LOADED_PRICES,
    "load_prices_incremental": jobs_sql.LOADED_INCREMENT,
    "sync_landing_zone": jobs_sql.SYNC_LANDING_ZONE,
    "cross_sectional_ranks": jobs_sql.CROSS_SECTIONAL_RANKS,
    "decile_spread": jobs_sql.DECILE_SPREAD,
    "spread_stats": jobs_sql.SPREAD_STATS,
    "newey_west_t": jobs_sql.NEWEY_WEST_T,
    "yearly_stability": jobs_sql.YEARLY_STABILITY,
    "sector_spread": jobs_sql.SECTOR_SPREAD,
    "walk_forward": jobs_sql.WALK_FORWARD,
    "combine_signals": jobs_sql.COMBINED_SIGNAL,
    "conditional_double_sort": jobs_sql.DOUBLE_SORT,
    "benchmark_buy_and_hold": jobs_sql.BENCHMARK_BUY_AND_HOLD,
    "portfolio_returns": jobs_sql.PORTFOLIO_RETURNS,
    "holdout_evaluation": jobs_sql.HOLDOUT_EVALUATION_MOMENTUM,
    "stream_latest_bars": jobs_sql.DEDUP_LATEST_BARS,
    "stream_high_water": jobs_sql.LATEST_PRICE_DATES,
    "stream_ingest_status": jobs_sql.STREAM_INGEST_STATUS,
    "stream_dq_alerts": jobs_sql.STREAM_DQ_ALERTS,
    "adjusted_history": jobs_sql.ADJUSTED_HISTORY,
    "membership_changes_by_year": jobs_sql.MEMBERSHIP_CHANGES_BY_YEAR,
    "turnover_by_decile": jobs_sql.TURNOVER_BY_DECILE,
    "sector_neutral_spread": jobs_sql.SECTOR_NEUTRAL_SPREAD,
    "restatement_impact": jobs_sql.RESTATEMENT_IMPACT,
    "refresh_lakehouse": jobs_sql.LAKEHOUSE_REPORT,
    "update_gold_features": jobs_sql.GOLD_CHANGES,
    "sector_history": jobs_sql.SECTOR_HISTORY,
    "clean_bars": jobs_sql.CLEAN_BARS,
    "resolve_renames": jobs_sql.RESOLVED_RENAMES,
    "survivorship_return_gap": jobs_sql.SURVIVORSHIP_RETURN_GAP,
    "index_change_effect": jobs_sql.INDEX_CHANGE_EFFECT,
}

@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


# jobs that find nothing in the small tables run on a made-up market
NEED_A_MARKET = {
    "compare_providers",
    "conditional_double_sort",
    "log_landed_reconciliation",
    "partial_pulls",
    "sector_spread",
    "split_repull",
    "stale_prices",
    "walk_forward",
}


@pytest.mark.parametrize("name", sorted(SQL_OF_JOB.keys() - NEED_A_MARKET))
def test_job_matches_sql(spark, sf, con, name):
    assert_same_rows(getattr(jobs, name)(spark, sf), con.execute(SQL_OF_JOB[name]))


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_market(spark, str(tmp_path_factory.mktemp("market")))


@pytest.mark.parametrize("name", sorted(NEED_A_MARKET))
def test_job_matches_sql_on_a_market(spark, market, name):
    assert_same_rows(getattr(jobs, name)(spark, market), duck(market).execute(SQL_OF_JOB[name]))


def test_sketches_are_close_to_exact_results(spark, market):
    counted = {r.gics_sector: r[1] for r in jobs.approx_tickers_by_sector(spark, market).collect()}
    assert set(counted) == {"Energy", "Tech"} and all(abs(n - 15) <= 1 for n in counted.values())
    returns = duck(market).execute(f"SELECT date, ret_1 FROM ({jobs_sql.TRAILING_RETURNS}) WHERE ret_1 IS NOT NULL").fetchall()
    by_day = {}
    for day, value in returns:
        by_day.setdefault(day, []).append(value)
    cuts = jobs.approx_return_deciles(spark, market).where("month(date) = 5").collect()
    assert len(cuts) > 9 * 7 * 19
    for row in cuts:
        values = by_day[row.date]
        assert abs(sum(v <= row.cut for v in values) - row.k * len(values) / 10) <= 1


def test_studies_tell_a_real_signal_from_none(spark, market):
    momentum = jobs.momentum_study(spark, market, shuffles=99).first()
    assert momentum.mean_spread > 0 and momentum.nw_t > 3 and momentum.placebo_p == 0.01
    reversal = jobs.reversal_study(spark, market, shuffles=99).first()
    assert reversal.mean_spread < 0 and reversal.n_dates > momentum.n_dates
    for study, sql in ((momentum, jobs_sql.SPREAD_STATS),):
        n, mean, median, rate = duck(market).execute(sql).fetchone()
        assert (study.n_dates, study.mean_spread, study.median_spread, study.hit_rate) == pytest.approx((n, mean, median, rate))


ODD_ROW_JOBS = [
    "dedup_latest_bars",
    "dedup_latest_actions",
    "pull_restatements",
    "pull_summary",
    "log_landed_reconciliation",
    "build_membership",
    "universe_summary",
    "canonicalize_symbols",
    "flatten_bars",
    "extract_actions",
    "ingest_outcomes",
    "load_prices_incremental",
    "sync_landing_zone",
    "dq_results",
    "refresh_lakehouse",
    "update_gold_features",
    "sector_history",
    "clean_bars",
    "resolve_renames",
    "survivorship_return_gap",
    "index_change_effect",
    "adjustment_factors",
    "stream_dq_alerts",
    "trailing_returns",
]


@pytest.mark.parametrize("name", ODD_ROW_JOBS)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same comparison on tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd).execute(SQL_OF_JOB[name]), may_be_empty=True)
