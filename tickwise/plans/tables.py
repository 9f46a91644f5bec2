"""Bronze, silver and gold tables, and compaction of the landing zone.

Every table is published as a new version (see ``tickwise.sources.landing``)
and read back with its declared schema, which also cuts the lineage so later
steps start from the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.dedup import dedup_latest_actions, dedup_latest_bars, silver_bars
from tickwise.operators.features import gold_features
from tickwise.operators.quality import dq_results, judged_bars
from tickwise.schemas import PRICE_PULLS
from tickwise.sources.landing import one_commit, publish_table, read_published, write_table

BRONZE = T.StructType(
    [*PRICE_PULLS.fields, T.StructField("source_path", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)


def bronze_rows(prices: DataFrame, loaded_at: str) -> DataFrame:
    path = F.concat(
        F.lit("prices/provider="), F.col("provider"), F.lit("/pull_id="), F.col("pull_id"), F.lit("/"), F.col("source_file")
    )
    return prices.select(*PRICE_PULLS.fieldNames(), path.alias("source_path"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def build_bronze(prices: DataFrame, out_root: str, loaded_at: str) -> DataFrame:
    """Every landed row unchanged, plus its source path and the load time."""
    root = f"{out_root}/bronze_prices"
    publish_table(bronze_rows(prices, loaded_at), root)
    return read_published(prices.sparkSession, root, BRONZE)


SILVER_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        *(T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "adj_close")),
        T.StructField("volume", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("pull_id", T.StringType()),
    ]
)


def _of_pull(dq: DataFrame, bars: DataFrame, pull_id: str | None) -> DataFrame:
    """The quality table with the run's pull id: by default the newest pull in
    ``bars``, so that a rerun over the same input gives the same table."""
    if pull_id is not None:
        return dq.withColumn("pull_id", F.lit(pull_id))
    return dq.crossJoin(F.broadcast(bars.agg(F.max("pull_id").alias("pull_id"))))


def build_silver(
    prices: DataFrame, actions: DataFrame, sessions: DataFrame, out_root: str, run_pull_id: str | None = None
) -> DataFrame:
    """Silver bars and actions (latest pull wins) and the quality table of the
    run, each published; returns the silver bars. The quality rules are counted
    on the published bars."""
    publish_table(silver_bars(prices), f"{out_root}/silver_bars", cluster_by=("ticker", "date"))
    publish_table(dedup_latest_actions(actions), f"{out_root}/silver_actions", cluster_by=("ticker", "date"))
    silver = read_published(prices.sparkSession, f"{out_root}/silver_bars", SILVER_BARS)
    publish_table(_of_pull(dq_results(prices, sessions, current=silver), silver, run_pull_id), f"{out_root}/dq_results")
    return silver


JUDGED_BARS = T.StructType(
    [*SILVER_BARS.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("state", T.StringType())]
)


def clean_bars(prices: DataFrame, sessions: DataFrame, out_root: str, move: float = 0.5) -> DataFrame:
    """Current bars without vendor errors and price glitches.

    All current bars are judged and written in one pass and one commit, those that
    break a rule to the quarantine (see :func:`quarantined_bars`).
    """
    bars = judged_bars(silver_bars(prices), sessions, move)
    state = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    with one_commit(prices.sparkSession, out_root) as folder:
        judged = bars.withColumn("state", state).sortWithinPartitions("state", "ticker", "date")
        judged.write.partitionBy("state").option("compression", "zstd").parquet(folder)
    return _judged(prices.sparkSession, out_root, "clean").drop("reasons")


def quarantined_bars(spark: SparkSession, out_root: str) -> DataFrame:
    """The bars that :func:`clean_bars` last rejected, with all ``reasons`` of each."""
    return _judged(spark, out_root, "quarantine")


def _judged(spark: SparkSession, out_root: str, state: str) -> DataFrame:
    return read_published(spark, out_root, JUDGED_BARS).where(F.col("state") == state).drop("state")


def write_dq_results(prices: DataFrame, sessions: DataFrame, out_root: str, run_pull_id: str | None = None) -> DataFrame:
    """The quality table, published under the run's pull id."""
    publish_table(_of_pull(dq_results(prices, sessions), prices, run_pull_id), f"{out_root}/dq_results")
    return read_published(prices.sparkSession, f"{out_root}/dq_results").select("rule", "checked", "failed")


def refresh_lakehouse(
    prices: DataFrame, actions: DataFrame, sessions: DataFrame, out_root: str, loaded_at: str, holdout: str = "2023-01-01"
) -> DataFrame:
    """Bronze, silver and gold tables of the whole landing zone, each made from the
    one before, with the size and dates of each.

    All five become current with one commit, so that readers never see tables of
    different runs together, and a run that fails leaves the last ones in place.
    Read them with ``read_published(spark, out_root, table=...)``.
    """
    keys = ("ticker", "date")
    with one_commit(prices.sparkSession, out_root) as folder:
        bronze = write_table(bronze_rows(prices, loaded_at), f"{folder}/bronze_prices")
        silver = write_table(silver_bars(bronze), f"{folder}/silver_bars", keys)
        current_actions = write_table(dedup_latest_actions(actions), f"{folder}/silver_actions", keys)
        dq = write_table(_of_pull(dq_results(bronze, sessions, current=silver), silver, None), f"{folder}/dq_results")
        gold = gold_features(silver, sessions, holdout=holdout, current=True)
        gold = write_table(gold, f"{folder}/gold_features", keys, already_partitioned=True)
    undated = dq.withColumns({"ticker": F.lit(None).cast("string"), "date": F.lit(None).cast("date")})
    tables = {
        "bronze_prices": bronze, "silver_bars": silver, "silver_actions": current_actions, "dq_results": undated, "gold_features": gold,
    }
    reports = [_size(name, table, name != "dq_results") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, reports)


def _size(name: str, table: DataFrame, dated: bool) -> DataFrame:
    tickers = F.count_distinct("ticker") if dated else F.lit(None).cast("long")
    return table.agg(
        F.count(F.lit(1)).alias("rows"), tickers.alias("tickers"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    ).select(F.lit(name).alias("table_name"), "rows", "tickers", "first_date", "last_date")


def build_gold_features(prices: DataFrame, sessions: DataFrame, out_root: str, holdout: str = "2023-01-01") -> DataFrame:
    """The gold feature table (sessions before the holdout only), published."""
    gold = gold_features(prices, sessions, holdout=holdout)
    root = f"{out_root}/gold_features"
    publish_table(gold, root, cluster_by=("ticker", "date"), already_partitioned=True)
    return read_published(prices.sparkSession, root)


def build_gold_from_compacted(compacted: DataFrame, sessions: DataFrame, out_root: str, holdout: str = "2023-01-01") -> DataFrame:
    """The gold table from a compacted (one row per ticker and date) table:
    the same result as :func:`build_gold_features` without deduplicating the
    landing zone again, so its only shuffle is the one on ticker."""
    gold = gold_features(compacted, sessions, holdout=holdout, current=True)
    root = f"{out_root}/gold_features"
    publish_table(gold, root, cluster_by=("ticker", "date"), already_partitioned=True)
    return read_published(compacted.sparkSession, root)


def compact_pulls(prices: DataFrame, out_root: str) -> DataFrame:
    """One current landed row per (ticker, date) with lineage, clustered by
    ticker and date; the landing zone is only read."""
    root = f"{out_root}/compacted_prices"
    publish_table(dedup_latest_bars(prices), root, cluster_by=("ticker", "date"))
    return read_published(prices.sparkSession, root, PRICE_PULLS)
