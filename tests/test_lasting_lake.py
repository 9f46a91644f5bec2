"""Jobs called twice on one lake folder."""

from pathlib import Path

import pytest

from tickwise import jobs
from tickwise.plans import studies
from tickwise.sources.landing import current_version


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.compact_pulls, "compact_pulls/compacted_prices"),
        (jobs.build_silver, "build_silver/silver_bars"),
        (jobs.build_gold_features, "build_gold_features/gold_features"),
    ],
)
def test_rerun_replaces_the_table(spark, root, scratch, job, table):
    first = job(spark, root, lake=scratch)
    version = current_version(spark, f"{scratch}/{table}")
    second = job(spark, root, lake=scratch)
    assert current_version(spark, f"{scratch}/{table}") > version
    assert first.count() > 0
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_silver_reruns_give_equal_tables(spark, root, scratch):
    for _ in range(2):
        jobs.build_silver(spark, root, lake=scratch)
    for table in ("silver_bars", "silver_actions", "dq_results"):
        commits = Path(f"{scratch}/build_silver/{table}").glob("_committed-*")
        first, second = (spark.read.parquet(str(c).replace("_committed-", "")) for c in commits)
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty() and not first.isEmpty()


def test_landed_pull_is_refused(spark, root, scratch):
    jobs.load_prices_full(spark, root, lake=scratch)
    with pytest.raises(FileExistsError):
        jobs.load_prices_full(spark, root, lake=scratch)


def test_holdout_is_read_once_per_hypothesis(spark, root, scratch):
    hidden = jobs.holdout_gate(spark, root, lake=scratch)
    shown = jobs.holdout_gate(spark, root, hypothesis="momentum", lake=scratch)
    assert shown.count() > hidden.count() > 0
    with pytest.raises(PermissionError):
        jobs.holdout_gate(spark, root, hypothesis="momentum", lake=scratch)
    with pytest.raises(PermissionError):
        jobs.holdout_evaluation(spark, root, "momentum", lake=scratch)
    jobs.holdout_evaluation(spark, root, "reversal", lake=scratch)


def test_a_reader_that_has_not_logged_yet_counts(spark, root, scratch, monkeypatch):
    # the first reader stops between its claim and its log row
    monkeypatch.setattr(studies, "datetime", None)
    with pytest.raises(AttributeError):
        jobs.holdout_gate(spark, root, hypothesis="momentum", lake=scratch)
    monkeypatch.undo()
    with pytest.raises(PermissionError):
        jobs.holdout_gate(spark, root, hypothesis="momentum", lake=scratch)


@pytest.mark.parametrize(
    "job", [jobs.stream_latest_bars, jobs.stream_high_water, jobs.stream_ingest_status, jobs.stream_dq_alerts]
)
def test_stream_resumes(spark, root, scratch, job):
    first = job(spark, root, lake=scratch).collect()
    assert first
    assert sorted(map(str, job(spark, root, lake=scratch).collect())) == sorted(map(str, first))
