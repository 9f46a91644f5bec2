"""The ingest log of universe loads."""

from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.plans.universe import load_universe
from tickwise.sources.tables import Tables


def test_log_has_each_dataset_with_true_reasons(spark, data_root, scratch):
    loaded = jobs.load_universe(spark, f"{data_root}/sf0.01", "2026-09-21T06:15:34Z", lake=scratch).collect()
    log = spark.read.parquet(f"{scratch}/load_universe/_ingest_log").collect()
    pulls = {r.pull_id for r in log}
    assert loaded and {r.pull_id for r in loaded} <= pulls
    assert len(log) == 3 * len(pulls)
    for pull in pulls:
        mine = [r for r in loaded if r.pull_id == pull]
        row = next(r for r in log if r.pull_id == pull and r.dataset == "index_membership")
        assert row.rows == len(mine)
        if mine:
            uncertain = sum(r.note is not None for r in mine)
            assert row.status == "ok"
            assert row.message == f"{len({r.ticker for r in mine})} tickers, {uncertain} uncertain intervals"
        else:
            assert row.status == "error" and row.message.startswith("no valid")


def test_missing_change_log_is_the_reason_for_all_three(spark, data_root, scratch):
    pages = Tables(spark, f"{data_root}/sf0.01").universe_pages
    pull = pages.agg(F.min("pull_id")).first()[0]
    left = pages.where((F.col("pull_id") != pull) | (F.col("kind") != "changes"))
    load_universe(left, scratch, "2026-09-21T06:15:34Z")
    log = spark.read.parquet(f"{scratch}/_ingest_log").where(F.col("pull_id") == pull).collect()
    assert len(log) == 3
    assert {(r.status, r.rows, r.message) for r in log} == {("error", 0, "no valid change-log page")}
