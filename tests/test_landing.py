"""Landing zone: pulls, latest pull, high-water marks, published versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.functions.dates import pull_id_for
from tickwise.operators.coverage import latest_price_dates
from tickwise.operators.dedup import dedup_latest_bars
from tickwise.operators.membership import latest_pull
from tickwise.schemas import PRICE_PULLS
from tickwise.sources.landing import current_version, land_pull, publish_table, read_published, scan_dataset

D = dt.date


def _bars(spark, rows):
    return spark.createDataFrame(
        [("yf", p, dt.datetime(2024, 1, 5), f"{t}.parquet", t, t, d, 1.0, 1.0, 1.0, 1.0, 1.0, 100) for p, t, d in rows],
        PRICE_PULLS,
    )


def test_pull_ids_sort_by_time():
    times = [dt.datetime(1999, 12, 31, 23, 59, 59), dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 1, 0, 0, 9)]
    ids = [pull_id_for(t) for t in times]
    assert ids == sorted(set(ids)) and dt.datetime.strptime(ids[2], "%Y%m%dT%H%M%SZ") == times[2]


def test_landed_pulls_add_up_and_stay(spark, scratch):
    pulls = {"q1": [("OAK", 3), ("ELM", 3)], "q2": [("OAK", 4)], "q3": [("OAK", 4), ("OAK", 5)]}
    for pull, bars in pulls.items():
        land_pull(_bars(spark, [(pull, t, D(2030, 7, day)) for t, day in bars]), scratch, "bars", "v", pull)
    landed = scan_dataset(spark, scratch, "bars", PRICE_PULLS)
    assert sorted((r.pull_id, r.ticker, r.date.day) for r in landed.collect()) == sorted((p, *b) for p, bars in pulls.items() for b in bars)
    assert {r.pull_id for r in latest_pull(landed).collect()} == {"q3"}
    assert {r.ticker: r.last_date.day for r in latest_price_dates(landed).collect()} == {"OAK": 5, "ELM": 3}
    with pytest.raises(FileExistsError):
        land_pull(_bars(spark, [("q1", "YEW", D(2030, 7, 9))]), scratch, "bars", "v", "q1")


def test_only_an_absent_dataset_is_empty(spark, scratch):
    assert scan_dataset(spark, scratch, "absent", PRICE_PULLS).count() == 0
    # partition folders that contradict each other
    for folder in ("a=1", "b=2/c=3"):
        spark.range(1).write.parquet(f"{scratch}/broken/{folder}")
    with pytest.raises(Exception):
        scan_dataset(spark, scratch, "broken", PRICE_PULLS).count()


def test_missing_dataset_reads_empty(spark, scratch):
    df = scan_dataset(spark, scratch, "prices", PRICE_PULLS)
    assert df.count() == 0 and df.schema == PRICE_PULLS


def test_pull_id_that_looks_numeric_stays_text(spark, scratch):
    land_pull(_bars(spark, [("007", "AAA", D(2024, 1, 2))]), scratch, "prices", "yf", "007")
    assert scan_dataset(spark, scratch, "prices", PRICE_PULLS).first().pull_id == "007"


def test_dedup_is_idempotent_and_order_free(spark):
    rows = [("p1", "AAA", D(2024, 1, 2)), ("p2", "AAA", D(2024, 1, 2)), ("p1", "BBB", D(2024, 1, 2)), ("p2", "BBB", D(2024, 1, 2))]
    df = _bars(spark, rows).withColumn("close", F.when(F.col("pull_id") == "p2", 2.0).otherwise(1.0))
    once = dedup_latest_bars(df)
    assert {(r.ticker, r.close) for r in once.collect()} == {("AAA", 2.0), ("BBB", 2.0)}
    twice = dedup_latest_bars(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    shuffled = dedup_latest_bars(df.orderBy(F.rand(7)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, once.collect()))


def test_later_pull_never_removes_a_key(spark):
    base = _bars(spark, [("p1", "AAA", D(2024, 1, 2)), ("p1", "AAA", D(2024, 1, 3))])
    later = base.unionByName(_bars(spark, [("p2", "AAA", D(2024, 1, 3))]))
    def keys(df):
        return {(r.ticker, r.date) for r in dedup_latest_bars(df).collect()}

    assert keys(base) <= keys(later)


def test_published_versions(spark, scratch):
    root = f"{scratch}/table"
    assert current_version(spark, root) is None
    publish_table(spark.range(3), root)
    publish_table(spark.range(5), root, cluster_by=("id",))
    assert read_published(spark, root).count() == 5


def test_dedup_of_increments_equals_dedup_of_all(spark, data_root):
    from tickwise.sources.tables import read_table

    prices = read_table(spark, f"{data_root}/sf0.001", "price_pulls")
    cut = sorted(r.pull_id for r in prices.select("pull_id").distinct().collect())[3]
    first = prices.filter(F.col("pull_id") < cut)
    later = prices.filter(F.col("pull_id") >= cut)
    stepwise = dedup_latest_bars(dedup_latest_bars(first).unionByName(later))
    whole = dedup_latest_bars(prices)
    assert stepwise.exceptAll(whole).count() == 0 and whole.exceptAll(stepwise).count() == 0
