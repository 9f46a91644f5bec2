"""End-to-end jobs that write: loads, published tables, the holdout gate."""

import pytest

from tickwise.operators.dedup import dedup_latest_bars
from tickwise.plans import prices as price_plans
from tickwise.plans import studies, tables
from tickwise.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def test_load_prices_refuses_existing_pull(spark, scratch, t):
    bars = price_plans.load_prices_full(t.vendor_drop, t.fetch_requests, scratch, "v", "20260921T000000Z", "2026-09-21T00:00:00Z")
    assert bars.count() > 0
    log = price_plans.read_ingest_log(spark, scratch)
    assert {r.status for r in log.collect()} <= {"ok", "error"}
    with pytest.raises(FileExistsError):
        price_plans.load_prices_full(t.vendor_drop, t.fetch_requests, scratch, "v", "20260921T000000Z", "2026-09-21T00:00:00Z")


def test_log_written_when_nothing_lands(spark, scratch, t):
    empty = t.vendor_drop.limit(0)
    price_plans.load_prices_full(empty, t.fetch_requests, scratch, "v", "20260922T000000Z", "2026-09-22T00:00:00Z")
    log = price_plans.read_ingest_log(spark, scratch).collect()
    assert log and all(r.status == "error" for r in log)


def test_compaction_rerun_replaces_whole(spark, scratch, t):
    a = tables.compact_pulls(t.price_pulls, scratch)
    b = tables.compact_pulls(t.price_pulls, scratch)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert b.count() == dedup_latest_bars(t.price_pulls).count()


def test_holdout_gate_and_flagged_reads(spark, scratch, t):
    view = studies.research_view(t.price_pulls, t.sessions)
    assert view.filter("date >= date'2023-01-01'").count() == 0
    log = f"{scratch}/access"
    flagged = studies.research_view(t.price_pulls, t.sessions, hypothesis="momentum", access_log=log)
    assert flagged.filter("date >= date'2023-01-01'").count() > 0
    with pytest.raises(PermissionError):
        studies.research_view(t.price_pulls, t.sessions, hypothesis="momentum", access_log=log)
    studies.holdout_evaluation(t.price_pulls, t.sessions, t.index_changes, t.index_constituents, log, "reversal")
    with pytest.raises(PermissionError):
        studies.holdout_evaluation(t.price_pulls, t.sessions, t.index_changes, t.index_constituents, log, "reversal")


def test_incremental_load_keeps_only_new_bars(spark, scratch, t):
    from pyspark.sql import functions as F

    from tickwise.operators.loads import plan_incremental

    bars = price_plans.load_prices(
        t.vendor_drop, t.fetch_requests, t.price_pulls, scratch, "v", "20260921T000000Z",
        "2026-09-21T00:00:00Z", mode="incremental", start="2004-01-01", today="2026-09-21",
    )
    plan = plan_incremental(t.price_pulls, t.fetch_requests, "2004-01-01", "2026-09-21")
    early = bars.join(plan, "ticker").filter(F.col("date") < F.col("fetch_start"))
    assert early.count() == 0
    assert bars.select("ticker").distinct().join(plan, "ticker", "left_anti").count() == 0
    with pytest.raises(ValueError):
        price_plans.load_prices(t.vendor_drop, t.fetch_requests, t.price_pulls, scratch, "v", "x", "2026-09-21T00:00:00Z", mode="weekly")


def test_gold_from_compacted_equals_gold_from_landing(spark, scratch, t):
    compacted = tables.compact_pulls(t.price_pulls, f"{scratch}/c")
    a = tables.build_gold_features(t.price_pulls, t.sessions, f"{scratch}/a")
    b = tables.build_gold_from_compacted(compacted, t.sessions, f"{scratch}/b")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
