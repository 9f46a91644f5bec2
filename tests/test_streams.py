"""Streams over arriving landed files equal the batch results, across restarts."""

import os

from pyspark.sql import functions as F

from tickwise.operators.coverage import latest_price_dates
from tickwise.operators.dedup import dedup_latest_bars
from tickwise.sources.tables import read_table
from tickwise.streaming import streams


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _drop_files(df, folder, parts, seed):
    """Write ``df`` into ``folder`` as ``parts`` files in a shuffled order."""
    shuffled = df.withColumn("_k", (F.rand(seed) * parts).cast("int"))
    for k in range(parts):
        shuffled.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_reads_touch_a_base_and_few_batches(spark, scratch, data_root, monkeypatch):
    monkeypatch.setattr(streams, "MOST_BATCHES", 3)
    prices = read_table(spark, f"{data_root}/sf0.001", "price_pulls")
    src, state = f"{scratch}/landed", f"{scratch}/state"
    _drop_files(prices, src, 8, 6)
    got = streams.stream_latest_bars(spark, src, state, f"{scratch}/ck", files_per_batch=1)
    folders = {path.rsplit("/", 2)[-2] for path in got.inputFiles()}
    assert len(folders) <= 3 and any(name.startswith("base-") for name in folders)
    assert _rows(got) == _rows(dedup_latest_bars(prices))


def test_latest_bars_and_high_water_across_restarts(spark, scratch, data_root):
    prices = read_table(spark, f"{data_root}/sf0.001", "price_pulls")
    src = f"{scratch}/landed"
    first, second = prices.randomSplit([0.5, 0.5], seed=3)
    _drop_files(first, src, 3, 1)
    streams.stream_latest_bars(spark, src, f"{scratch}/state", f"{scratch}/ck1", files_per_batch=1)
    streams.stream_high_water(spark, src, f"{scratch}/hw", f"{scratch}/ck2", files_per_batch=1)
    _drop_files(second, src, 3, 2)
    got = streams.stream_latest_bars(spark, src, f"{scratch}/state", f"{scratch}/ck1", files_per_batch=2)
    assert _rows(got) == _rows(dedup_latest_bars(prices))
    hw = streams.stream_high_water(spark, src, f"{scratch}/hw", f"{scratch}/ck2", files_per_batch=2)
    assert _rows(hw) == _rows(latest_price_dates(prices))


def test_ingest_status_and_alerts(spark, scratch, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "ingest_log")
    _drop_files(log, f"{scratch}/log", 2, 4)
    got = streams.stream_ingest_status(spark, f"{scratch}/log", f"{scratch}/st", f"{scratch}/ck3")
    expected = log.groupBy("dataset", "status").agg(F.count(F.lit(1)).alias("entries"))
    assert _rows(got) == _rows(expected)

    prices = read_table(spark, f"{data_root}/sf0.001", "price_pulls")
    _drop_files(prices, f"{scratch}/px", 2, 5)
    a = streams.stream_dq_alerts(spark, f"{scratch}/px", f"{scratch}/alerts", f"{scratch}/ck4")
    again = streams.stream_dq_alerts(spark, f"{scratch}/px", f"{scratch}/alerts", f"{scratch}/ck4")
    assert _rows(a) == _rows(again) == _rows(streams.alert_rules(prices))
    assert os.path.isdir(f"{scratch}/alerts")
