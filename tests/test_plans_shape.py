"""Physical plans of the bar jobs: no exchange gathers bar-sized data into one
partition, and no Python runs in them."""

import datetime as dt

import pytest

from tests.market import TICKERS, weekdays, write_market
from tickwise import jobs
from tickwise.operators.coverage import member_price_coverage
from tickwise.schemas import PRICE_PULLS
from tickwise.sources.tables import Tables

BAR_JOBS = [
    "dedup_latest_bars",
    "align_calendar",
    "trailing_returns",
    "forward_returns",
    "decile_spread",
    "pit_sector_coverage",
    "cross_sectional_ranks",
    "pit_panel",
    "adjustment_factors",
    "pull_restatements",
    "history_coverage",
    "sector_coverage",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return plan


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _single_partition_subtrees(plan):
    for node in _nodes(plan):
        name = node.getClass().getSimpleName()
        if name == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString():
            yield node.treeString()


@pytest.mark.parametrize("name", BAR_JOBS)
def test_bar_jobs_stay_partitioned_and_jvm_side(spark, data_root, name, scratch):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for sub in _single_partition_subtrees(plan):
        assert "price_pulls" not in sub, sub[:2000]
    text = plan.treeString()
    assert not any(p in text for p in PYTHON_NODES)


def test_holdout_filter_reaches_the_scan(spark, data_root):
    df = jobs.forward_returns(spark, f"{data_root}/sf0.001")
    scans = [n.toString() for n in _nodes(_plan(df)) if n.getClass().getSimpleName() == "FileSourceScanExec"]
    price_scans = [s for s in scans if "price_pulls" in s]
    assert price_scans and all("LessThan(date,2023-01-01)" in s for s in price_scans)


@pytest.mark.parametrize("name", ["align_calendar", "trailing_returns", "momentum_12_1", "drawdown", "rolling_volatility"])
def test_series_jobs_shuffle_bars_twice(spark, data_root, name):
    """Dedup on (ticker, date), then every per-ticker window on ticker."""
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    on_bars = [
        n.outputPartitioning().toString()
        for n in _nodes(_plan(df))
        if n.getClass().getSimpleName() == "ShuffleExchangeExec" and "price_pulls" in n.treeString()
    ]
    assert len(on_bars) == 2, on_bars
    assert any(p.startswith("hashpartitioning(ticker") and "date" in p for p in on_bars)
    assert any(p.startswith("hashpartitioning(ticker") and "date" not in p for p in on_bars)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_market(spark, str(tmp_path_factory.mktemp("market")))


@pytest.fixture()
def fixed_plans(spark):
    """Plans that stay as they are while they run, so that their row counts can be read."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _most_rows(df) -> int:
    """Runs ``df``; the most rows that any step of its plan put out."""
    df.collect()
    counts = [n.metrics().get("numOutputRows") for n in _nodes(_plan(df))]
    return max(c.get().value() for c in counts if c.isDefined())


def test_daily_counts_make_no_row_per_member_and_day(spark, market, fixed_plans):
    df = jobs.universe_daily_counts(spark, market)
    assert _most_rows(df) < 3 * len(weekdays()) < len(TICKERS) * len(weekdays())
    assert {r.members for r in df.collect()} == {len(TICKERS) - 1, len(TICKERS)}  # one ticker joins in 2016


def test_price_coverage_makes_no_row_per_member_and_day(spark, market, fixed_plans):
    t, at, last = Tables(spark, market), dt.datetime(2022, 1, 1), dt.date(2021, 12, 31)
    bar = spark.createDataFrame([("v", "p1", at, "f", "T05", "T05", last, *[1.0] * 5, 1)], PRICE_PULLS)
    df = member_price_coverage(bar, t.sessions, t.index_changes, t.index_constituents, "2015-01-01")
    assert _most_rows(df) < 3 * len(weekdays()) < len(TICKERS) * len(weekdays())
    n = sum(day.year == 2021 for day in weekdays())
    (got,) = (tuple(r)[1:5] for r in df.collect() if r.year == 2021)
    assert got == (len(TICKERS), len(TICKERS) - 1, len(TICKERS) * n, 1)
