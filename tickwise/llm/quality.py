"""Choosing training text by importance resampling.

Two generative models over hashed n-grams are counted: one from documents known
to be good, one from all documents. Each gives the chance that a document holds
an n-gram: a single word, or a pair of neighbouring word shapes (case, trailing
marks, and whether the word repeats). The ratio of the two models over a
document's n-grams is its weight. Documents are then drawn
without replacement by weight: each log weight gets Gumbel noise, and the
highest sums are taken.

Two things keep chance differences from adding up over long texts: counts are
smoothed by a prior that expects both models to agree, and n-grams whose ratio
is near 1 count as 1. Each n-gram has a bucket in two hash tables, and the ratio
nearer to 1 counts, so that sharing one bucket with a bad word does no harm. The number of documents to draw is the sum of all weights,
no document counting more than once: what the target would be expected to keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, text_key, with_decisions
from tickwise.operators.sequence import rank_within

BUCKETS = 1 << 17  # of each of the two tables
CACHED_WORDS = 500_000


class NgramCoder(dict):
    """Word to one number: the hash of its core, and in the last 20 bits that of
    its shape."""

    def __missing__(self, word: str) -> int:
        start, end = 0, len(word)
        while start < end and not word[start].isalnum():
            start += 1
        while end > start and not word[end - 1].isalnum():
            end -= 1
        core = word[start:end]
        case = "upper" if core.isupper() and len(core) > 1 else "title" if core[:1].isupper() else "lower"
        shape = f"{case if core else 'mark'} {word[end : end + 3]}"
        core_hash = xxhash.xxh3_64_intdigest((core.lower() or word).encode("utf-8", "replace"))
        shape_hash = xxhash.xxh3_64_intdigest(shape.encode("utf-8", "replace"))
        coded = core_hash >> 20 << 20 | shape_hash >> 44
        if len(self) < CACHED_WORDS:
            self[word] = coded
        return coded

    def buckets(self, text: str) -> np.ndarray:
        """Buckets of the distinct n-grams of ``text``, a row for each table."""
        words = text.split()
        if not words:
            return np.zeros((2, 0), np.int64)
        coded = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        core, shape = coded >> np.uint64(20), coded & np.uint64((1 << 20) - 1)
        pairs = shape[:-1] * np.uint64(0x9E3779B97F4A7C15) + shape[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        pairs += (core[:-1] == core[1:]).astype(np.uint64) * np.uint64(0x165667B19E3779F9)
        found = np.unique(np.concatenate([core, pairs ^ (pairs >> np.uint64(29))]))
        again = (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        return np.stack([found % np.uint64(BUCKETS), BUCKETS + again % np.uint64(BUCKETS)]).astype(np.int64)


def ngram_ratios(docs: DataFrame, good: DataFrame, prior: float, ignored: float) -> np.ndarray:
    """Log ratio of the target model to the raw model per bucket of both tables.

    All of ``docs`` count for the raw model, those whose ``doc_id`` is in
    ``good`` also for the target. Collects one row per bucket at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last bucket counts the documents
        coder, counts = NgramCoder(), np.zeros((2, 2 * BUCKETS + 1), np.int64)
        for batch in batches:
            for text, is_good in zip(batch.column(0), batch.column(1).to_pylist()):
                # two n-grams of a document in one bucket count once
                found = np.append(coder.buckets(text.as_py()).ravel(), 2 * BUCKETS)
                counts[0, found] += 1
                if is_good:
                    counts[1, found] += 1
        held = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])], names=["bucket", "raw", "target"]
        )

    marked = docs.join(F.broadcast(good.select("doc_id", F.lit(True).alias("_good"))), "doc_id", "left").select(
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("_good", F.lit(False)).alias("good")
    )
    counts = marked.mapInArrow(count, "bucket long, raw long, target long")
    table = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros((2, 2 * BUCKETS + 1))
    raw[table["bucket"]], target[table["bucket"]] = table["raw"], table["target"]
    if target[-1] == 0:
        return np.zeros(2 * BUCKETS)
    ratios = np.log((target + prior) / (raw * (target[-1] / raw[-1]) + prior))[:-1]
    return np.where(np.abs(ratios) < ignored, 0, ratios)


def log_weight(ratios: np.ndarray, buckets: np.ndarray) -> float:
    first, second = ratios[buckets]
    return float(np.where(np.abs(first) < np.abs(second), first, second).sum())


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, _text_key, log_weight`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = NgramCoder()
        for batch in batches:
            sums = [log_weight(shared.value, coder.buckets(text.as_py())) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums, pa.float64())],
                names=["doc_id", "_text_key", "log_weight"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("_text_key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, _text_key long, log_weight double")


def resample(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    prior: float = 5.0,
    ignored: float = 0.7,
    seed: int = 11,
) -> DataFrame:
    """The documents drawn towards the target.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id, quality,
    toxic``. The target is documents labelled ``quality = 1`` and ``toxic = 0``,
    of which ``max_labels`` at most are used, chosen by hash. Without any, all
    weights are 1 and every document is drawn. A null or blank text weighs 1.
    Rows that repeat id and text are separate draws with equal weight. Returns
    ``doc_id, _text_key, log_weight, kept`` for the drawn rows only.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    bounded = good.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(max_labels)
    weights = saved(log_weights(docs, ngram_ratios(docs, bounded, prior, ignored)))
    even = (F.pmod(F.xxhash64("doc_id", "_text_key", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    keyed = weights.withColumn("_order", F.struct((F.log(-F.log(even)) - F.col("log_weight")).alias("key"), "doc_id"))
    ranked = rank_within(keyed.withColumn("_all", F.lit(0)), "_all", "_order", "_place")
    size = ranked.agg(F.round(F.sum(F.least(F.lit(1.0), F.exp("log_weight")))).alias("_size"))
    drawn = ranked.crossJoin(F.broadcast(size)).where(F.col("_place") <= F.col("_size"))
    return drawn.select("doc_id", "_text_key", "log_weight", F.lit(True).alias("kept"))


def resampled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn rows of ``docs``, whole."""
    same = Window.partitionBy("doc_id", "_text_key").orderBy("_text_key")
    drawn = resample(docs, labels).withColumn("_repeat", F.row_number().over(same))
    return with_decisions(docs, drawn, [])
