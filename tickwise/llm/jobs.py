"""The operators of this package applied to the tables of a folder.

Every job is ``job(spark, root)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import exact, lines, mixing, near, packing, passages, quality, secret_scan, topk, urls


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Text of a tokenizers file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents, by pairs of words."""
    found = near.near_duplicates(table(spark, root, "documents"), words=2)
    return found.drop("text_key")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of sources with weights 1, 2, 3 takes."""
    mix = mixing.mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_definition())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return topk.top_by_inner_product(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, plain and encoded."""
    return secret_scan.scan_secrets(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by URL. A page counts as bad if the document
    extracted from it, which has its id, is labelled of low quality or toxic."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return urls.judge_urls(table(spark, root, "pages"), outcomes)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because many documents repeat them."""
    return lines.line_report(table(spark, root, "documents"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn towards those labelled good."""
    drawn = quality.resample(table(spark, root, "documents"), table(spark, root, "labels"))
    return drawn.select("doc_id", "kept", "log_weight")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents, white space aside."""
    return exact.exact_duplicates(table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in all documents, by ten words in a row."""
    found = passages.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return passages.passage_digests(found)
