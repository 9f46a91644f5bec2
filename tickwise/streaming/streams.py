"""Streams over landed files.

Each stream reads a folder of Parquet files with a declared schema, runs with
a checkpoint in the session's shared folder and processes whatever has
arrived (``availableNow``), so a stopped stream restarts where it left off.

No stream watermarks on ``date``: a split reload delivers decades-old bars,
and a correction must still replace an older pull's row however late it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.dedup import BAR_KEY, dedup_latest
from tickwise.operators.quality import PRICE_COLUMNS
from tickwise.schemas import INGEST_LOG, PRICE_PULLS
from tickwise.sources.landing import mark, path_exists

COMMIT_PREFIX = "_batch-"
BASE_PREFIX = "_base-"
MOST_BATCHES = 16


def watch_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch. A folder is watched as it is; a
    single file becomes a glob matching exactly that name, so its parent
    folder is watched for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    path = watch_path(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _committed(spark: SparkSession, root: str, prefix: str = COMMIT_PREFIX) -> dict[int, str]:
    """batch id -> folder of its committed attempt."""
    if not path_exists(spark, root):
        return {}
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: dict[int, str] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix):
            out.setdefault(int(name[len(prefix):].split("-", 1)[0]), f"{root}/{name[1:]}")
    return dict(sorted(out.items()))


def _write_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame, prefix: str = COMMIT_PREFIX) -> None:
    """Write one micro-batch's version once: a replayed batch that already
    committed is skipped; an attempt that died before committing is left
    unread and a fresh attempt folder is written."""
    if batch_id in _committed(spark, root, prefix):
        return
    marker = f"{prefix}{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{root}/{marker[1:]}")
    mark(spark, root, marker)


def _current_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders that hold the state: the newest base and the batches after it."""
    bases = _committed(spark, root, BASE_PREFIX)
    through = max(bases, default=-1)
    return [bases[i] for i in (through,) if i in bases] + [
        folder for i, folder in _committed(spark, root).items() if i > through
    ]


def latest_bars_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Current bars from the committed versions of the state table."""
    parts = _current_parts(spark, state_root)
    if not parts:
        return spark.createDataFrame([], PRICE_PULLS)
    return dedup_latest(spark.read.schema(PRICE_PULLS).parquet(*parts), BAR_KEY)


def stream_latest_bars(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the current bar per (ticker, date) as landed files arrive.

    Each micro-batch writes the winners among its own rows as a new version of
    the state table and then commits it; the current table is latest-pull-wins over
    all committed versions, which is the same as over all rows because the rule is
    associative. A batch replayed after a crash finds its commit and is skipped, so
    none is lost or applied twice. Every ``MOST_BATCHES`` batches the versions are
    merged into a base, so that a read touches the base and few batches after it.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, state_root, batch_id, dedup_latest(batch, BAR_KEY))
        if len(_current_parts(spark, state_root)) > MOST_BATCHES:
            _write_batch(spark, state_root, batch_id, latest_bars_state(spark, state_root), BASE_PREFIX)

    _run(_source(spark, source, PRICE_PULLS, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return latest_bars_state(spark, state_root)


def _complete_to_table(agg: DataFrame, table_root: str, checkpoint: str) -> None:
    """Run a streaming aggregate in complete mode; every micro-batch writes
    the full (small) result as a new committed version."""
    spark = agg.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, table_root, batch_id, batch)

    _run(agg.writeStream.outputMode("complete").foreachBatch(apply), checkpoint)


def _latest_version(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    batches = _committed(spark, table_root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(list(batches.values())[-1])


def stream_high_water(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running max date per ticker; one state row per ticker in the state store."""
    agg = _source(spark, source, PRICE_PULLS, files_per_batch).groupBy("ticker").agg(
        F.max("date").alias("last_date")
    )
    _complete_to_table(agg, table_root, checkpoint)
    return _latest_version(spark, table_root, "ticker string, last_date date")


def stream_ingest_status(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of log rows per (dataset, status)."""
    agg = _source(spark, source, INGEST_LOG, files_per_batch).groupBy("dataset", "status").agg(
        F.count(F.lit(1)).alias("entries")
    )
    _complete_to_table(agg, table_root, checkpoint)
    return _latest_version(spark, table_root, "dataset string, status string, entries bigint")


def alert_rules(df: DataFrame) -> DataFrame:
    """One row per landed row and failed row-level rule."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    null_price = F.lit(False)
    non_positive = F.lit(False)
    for col in PRICE_COLUMNS:
        null_price = null_price | F.col(col).isNull() | F.isnan(col)
        non_positive = non_positive | F.coalesce(F.col(col) <= 0, F.lit(False))
    complete = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    ordered = (lo <= F.least(o, c)) & (F.least(o, c) <= F.greatest(o, c)) & (F.greatest(o, c) <= h)
    rules = F.array(
        F.when(null_price, F.lit("null_price")),
        F.when(non_positive, F.lit("non_positive_price")),
        F.when(complete & ~ordered, F.lit("ohlc_order")),
        F.when(F.col("volume") < 0, F.lit("negative_volume")),
    )
    return (
        df.select("provider", "pull_id", "source_file", "ticker", "date", F.explode(rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def stream_dq_alerts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Row-level alerts appended to a Parquet sink; the file sink and the
    checkpoint together emit each alert once across restarts."""
    alerts = alert_rules(_source(spark, source, PRICE_PULLS, files_per_batch))
    _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(
        "provider string, pull_id string, source_file string, ticker string, date date, rule string"
    ).parquet(sink)


__all__ = [
    "stream_latest_bars",
    "stream_high_water",
    "stream_ingest_status",
    "stream_dq_alerts",
    "latest_bars_state",
]
