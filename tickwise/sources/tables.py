"""Read the stored tables of a folder with their declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. A
table that is absent reads as an empty frame with the declared columns, so a
first run over an empty landing zone plans like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tickwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of folder ``root``, typed by its declared schema."""
    schema = TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
