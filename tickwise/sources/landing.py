"""The append-only landing zone and published tables.

A dataset lives under ``<root>/<dataset>/provider=<p>/pull_id=<id>/``; every
load adds a new pull folder and never touches earlier ones. Provider and pull
id live only in the path and come back as columns on read. All datasets of a
pull appear together: each run writes to folders of its own below the pull's, and
readers see them once one marker in ``<root>/_pulls`` names pull and run. What a run
leaves that died before that stays unread, and the pull can be loaded again.

Tables derived from the landing zone (compacted bars, silver, gold) are
published as versions: each write goes to a fresh version folder, and only
after it has fully succeeded is a commit marker renamed into place, so readers
(which take the newest committed version) see either the old table or the new
one, never a half-written one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_PREFIX = "_committed-"
PULLS = "_pulls"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether this call is the first to create the empty file ``name``."""
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{quote(name, safe='')}")
    try:
        fs.create(path, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in str(error.java_exception) or fs.exists(path):
            return False
        raise
    return True


def landed_pulls(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """Provider, pull id and run of every landed pull."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{PULLS}")
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return [tuple(map(unquote, name.split("~"))) for name in names if name.count("~") == 2]


class Landing:
    """One run that lands datasets of one or more pulls."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run = spark, root.rstrip("/"), uuid.uuid4().hex

    def refuse_landed(self, provider: str, pull_id: str) -> None:
        if any(pull[:2] == (provider, pull_id) for pull in landed_pulls(self.spark, self.root)):
            raise FileExistsError(f"pull {pull_id} of provider {provider} already landed")

    def write(self, df: DataFrame, dataset: str) -> None:
        """Adds the rows of ``df`` (zstd Parquet) to the pulls that they name."""
        parts = df.withColumn("run", F.lit(self.run)).write.partitionBy("provider", "pull_id", "run")
        parts.mode("append").option("compression", "zstd").parquet(f"{self.root}/{dataset}")

    def written(self, dataset: str, schema: T.StructType) -> DataFrame:
        """What this run wrote, also before it is committed."""
        return _scan(self.spark, self.root, dataset, schema, F.col("run") == self.run)

    def commit(self, pulls: Iterable[tuple[str, str]]) -> None:
        """Shows all that was written for each of ``pulls`` to readers."""
        for pull in pulls:
            mark(self.spark, f"{self.root}/{PULLS}", "~".join(quote(part, safe="") for part in (*pull, self.run)))


def land_pull(df: DataFrame, root: str, dataset: str, provider: str, pull_id: str) -> None:
    """Land ``df`` as a pull of one dataset; an existing pull is refused."""
    landing = Landing(df.sparkSession, root)
    landing.refuse_landed(provider, pull_id)
    landing.write(df.withColumns({"provider": F.lit(provider), "pull_id": F.lit(pull_id)}), dataset)
    landing.commit([(provider, pull_id)])


def _scan(spark: SparkSession, root: str, dataset: str, schema: T.StructType, wanted: Column) -> DataFrame:
    base = f"{root.rstrip('/')}/{dataset}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    # a filter on the folders' names only, so that other folders aren't read
    rows = spark.read.schema(T.StructType([*schema, T.StructField("run", T.StringType())])).parquet(base)
    return rows.where(wanted).select(*schema.fieldNames())


def scan_dataset(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """Every landed pull of a dataset, with provider and pull_id from the path; an
    absent dataset reads as an empty frame of ``schema``."""
    landed = ["~".join(pull) for pull in landed_pulls(spark, root)]
    return _scan(spark, root, dataset, schema, F.concat_ws("~", "provider", "pull_id", "run").isin(landed))


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame, target: str, cluster_by: tuple[str, ...] = (), already_partitioned: bool = False
) -> DataFrame:
    """Write ``df`` to the new folder ``target`` and read it from there (see
    :func:`publish_table` for the other parameters)."""
    out = df
    if cluster_by:
        if not already_partitioned:
            out = out.repartition(cluster_by[0])
        out = out.sortWithinPartitions(*cluster_by)
    out.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@contextmanager
def one_commit(spark: SparkSession, root: str) -> Iterator[str]:
    """A new version folder for tables that belong together. They become current
    at once when the block ends; if it fails, the last version stays."""
    version = _new_version()
    yield f"{root.rstrip('/')}/{version}"
    _commit(spark, root, version)


def publish_table(
    df: DataFrame,
    table_root: str,
    cluster_by: tuple[str, ...] = (),
    already_partitioned: bool = False,
) -> str:
    """Write ``df`` as a new version of the table and make it current.

    With ``cluster_by`` the rows are hash partitioned on its first column
    (skipped when ``already_partitioned``, e.g. after windows per ticker) and
    sorted on all of them, so every key's rows sit together in one file in key
    order and Parquet row-group statistics let readers skip the rest. Hash
    partitioning avoids the extra pass over the input that range partitioning
    spends on sampling. Earlier versions stay on disk untouched.
    """
    version = _new_version()
    target = f"{table_root.rstrip('/')}/{version}"
    write_table(df, target, cluster_by, already_partitioned)
    _commit(df.sparkSession, table_root, version)
    return target


def _commit(spark: SparkSession, table_root: str, version: str) -> None:
    mark(spark, table_root, f"{COMMIT_PREFIX}{version}")


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """An empty file ``name``, renamed into place (a rename onto a new name is
    atomic on HDFS and local file systems)."""
    fs, root = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(root, f"_tmp-{uuid.uuid4().hex}")
    fs.create(tmp, False).close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(root, name)):
        raise OSError(f"could not commit {name} in {folder}")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest committed version of a published table, if any."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    commits = sorted(n[len(COMMIT_PREFIX):] for n in names if n.startswith(COMMIT_PREFIX))
    return commits[-1] if commits else None


def read_published(
    spark: SparkSession, table_root: str, schema: T.StructType | None = None, table: str | None = None
) -> DataFrame:
    """The current version of a table, or of one ``table`` of a set that is
    committed together."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet("/".join([table_root.rstrip("/"), version, *([table] if table else [])]))


def stamp_lineage(df: DataFrame, pulled_at: str, snapshot: bool = False) -> DataFrame:
    """Adds ``pulled_at`` (and ``snapshot_date``, its UTC calendar day, for
    index snapshots). ``pulled_at`` is an ISO instant such as
    ``2026-09-15T10:18:00Z``; the caller supplies the clock."""
    instant = datetime.fromisoformat(pulled_at.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    out = df.withColumn("pulled_at", F.lit(pulled_at).cast("timestamp"))
    if snapshot:
        out = out.withColumn("snapshot_date", F.lit(instant.astimezone(timezone.utc).date()))
    return out
