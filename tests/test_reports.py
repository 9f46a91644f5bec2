"""Reports that jobs publish beside their result."""

import pytest
from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.sources.landing import read_published
from tickwise.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "job, kind, report",
    [
        (jobs.extract_constituents, "constituents", "extract_constituents/rejected_pages"),
        (jobs.extract_changes, "changes", "extract_changes/page_report"),
    ],
)
def test_every_page_has_rows_or_is_reported(spark, root, scratch, job, kind, report):
    parsed = {r.page_id for r in job(spark, root, lake=scratch).select("page_id").distinct().collect()}
    rows = read_published(spark, f"{scratch}/{report}").collect()
    refused = {r.page_id for r in rows if kind == "constituents" or not r.matched}
    pages = Tables(spark, root).universe_pages.filter(F.col("kind") == kind)
    assert parsed and parsed | refused == {r.page_id for r in pages.select("page_id").collect()}
    assert not parsed & refused
    if kind == "constituents":
        assert rows and all(r.missing for r in rows)


def test_sync_reports_skipped_files_and_folders(spark, root, scratch):
    plan = jobs.sync_landing_zone(spark, root, lake=scratch).collect()
    skipped = read_published(spark, f"{scratch}/sync_landing_zone/skipped").first().skipped
    folders = [r.target_dir for r in read_published(spark, f"{scratch}/sync_landing_zone/target_dirs").collect()]
    local = Tables(spark, root).file_inventory.filter("side = 'local'").select("relative_path").distinct().count()
    assert skipped > 0 and skipped + len(plan) == local
    assert sorted(folders) == sorted({r.target_dir for r in plan})
