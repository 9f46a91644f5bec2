"""What a copy run would do, from the listings of both sides."""

import datetime as dt

import pytest

from tickwise.operators.sync import sync_plan, sync_skipped, sync_target_dirs

# path, bytes here, bytes there (None: absent)
FILES = [
    ("bars/day=mon/a.parquet", 700, 700),
    ("bars/day=mon/b.parquet", 701, 7),
    ("bars/day=tue/a.parquet", 0, None),
    ("log.parquet", 1, 1),
    ("bars/day=old/a.parquet", None, 5),
]


@pytest.fixture()
def listing(spark):
    seen = dt.datetime(2031, 5, 6)
    rows = [(side, path, size, seen) for path, *sizes in FILES for side, size in zip(("local", "remote"), sizes) if size is not None]
    return spark.createDataFrame(rows, "side string, relative_path string, length long, modified_at timestamp")


def test_only_absent_and_changed_files_are_copied(listing):
    plan = sync_plan(listing, "/backup")
    want = {path for path, here, there in FILES if here is not None and here != there}
    assert {r.relative_path for r in plan.collect()} == want
    assert all(r.target_path.startswith("/backup/") and r.target_path.endswith(r.relative_path) for r in plan.collect())
    assert {r.target_dir for r in sync_target_dirs(plan).collect()} == {r.target_path.rpartition("/")[0] for r in plan.collect()}


def test_files_of_equal_size_are_counted_as_skipped(listing):
    assert sync_skipped(listing).first().skipped == sum(here == there for _, here, there in FILES)
