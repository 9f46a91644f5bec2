"""Near-duplicate documents by MinHash and sequential Bayesian verification.

A document is its set of word shingles. Documents with equal sets are put
together first, so copies cost nothing later. MinHash bands then put similar sets
into common buckets. A first pass compares each set with a few members of its
buckets, which ties most of a large group together. Where a bucket still holds
several components, sets outside the group's largest component are compared with
the whole group, in blocks of bounded size, so that only links become rows.

A candidate pair's signatures are compared batch by batch. After each batch the
pair is given up if the posterior probability that its similarity reaches the
threshold is below ``miss``. Pairs that survive are verified on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, small, text_key, with_decisions

CACHED_WORDS = 1_000_000
BATCH = 24
BLOCK_SHINGLES = 1 << 16
LINK = "a long, b long"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words (divided by
    ASCII white space, A-Z lower-cased). A shorter text is one shingle."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(codes))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def min_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each multiplicative permutation over the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start : start + 512, None] * factors).min(axis=0), out=least)
    return least >> np.uint64(24)


def sketches(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per row ``doc_id, text_key, n_shingles, set_id`` and, unless the text has
    no words, ``buckets`` (one hash per band) and ``signature`` (a byte per
    permutation)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        factors = np.random.default_rng(1).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        weights = np.random.default_rng(2).integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, ids, buckets, signatures = [], [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words, hashes)
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                least = min_hashes(shingles, factors)
                mixed = (least.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                buckets.append((mixed * weights[0, 0]).astype(np.int64))
                signatures.append((least & np.uint64(255)).astype(np.uint8).tobytes())
            values = pa.array(np.concatenate(buckets) if buckets else np.zeros(0, np.int64))
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(offsets, values), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "buckets", "signature"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    schema = "doc_id long, text_key long, n_shingles long, set_id binary, buckets array<long>, signature binary"
    return texts.mapInArrow(sketch, schema)


def least_matches(length: int, threshold: float, miss: float) -> list[tuple[int, int]]:
    """For each batch end ``n``, the fewest equal hashes among ``n`` at which a
    similarity of ``threshold`` or more still has posterior probability ``miss``
    (uniform prior)."""
    bounds = []
    for n in [*range(BATCH, length, BATCH), length]:
        tail = matches = 0
        while matches <= n:
            tail += math.comb(n + 1, matches) * threshold**matches * (1 - threshold) ** (n + 1 - matches)
            if tail >= miss:
                break
            matches += 1
        bounds.append((n, matches))
    return bounds


def surviving(left: np.ndarray, right: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Rows at which no batch rules out that ``left`` and ``right``, signatures
    row by row, are similar enough. ``left`` may be one row for all."""
    left = np.broadcast_to(left, right.shape)
    alive, matches, start = np.arange(len(right)), np.zeros(len(right), np.int64), 0
    for end, least in bounds:
        matches[alive] += (left[alive, start:end] == right[alive, start:end]).sum(axis=1)
        alive, start = alive[matches[alive] >= least], end
    return alive


def stacked(signatures: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, length)


def likely_pairs(pairs: DataFrame, sets: DataFrame, length: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """Pairs ``a, b`` that no batch of their signatures rules out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = surviving(stacked(batch.column(2), length), stacked(batch.column(3), length), bounds)
            yield batch.select([0, 1]).take(pa.array(alive))

    a, b = (sets.select(F.col("node").alias(x), F.col("signature").alias(f"signature_{x}")) for x in ("a", "b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "signature_a", "signature_b")
    return both.mapInArrow(compare, LINK)


def full_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` for distinct ``nodes``, from the text of one document each."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), words, hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["node", "shingles"])

    needed = saved(nodes.join(sets, "node").select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    texts = docs.select("doc_id", "text").join(small(needed), same)
    return saved(
        texts.select("node", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .mapInArrow(shingles, "node long, shingles binary")
        .dropDuplicates(["node"])
    )


def linked_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have a Jaccard similarity of ``percent`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for x, y in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
                if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
                    links.append(False)
                    continue
                at = np.searchsorted(left, right)
                common = int((left[np.minimum(at, len(left) - 1)] == right).sum())
                links.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))

    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), sets, docs, words)
    a, b = (full.select(F.col("node").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in ("a", "b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "shingles_a", "shingles_b")
    return both.mapInArrow(verify, LINK)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (its least node) for every node in ``links``.

    Alternates two steps: a node's larger neighbours, then its smaller ones, are
    tied to the least neighbour it knows. Every step cuts the distance to the
    component's least node. It ends when every node that knows a smaller one
    knows no other, for then that one is the least of the component.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("b").alias("degree")))
        if known.where("least < a and degree > 1").count() == 0:
            return known.select(F.col("a").alias("node"), F.col("least").alias("component"))
        larger = both.join(known, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(smaller.where("a <> b").distinct())


def first_pairs(members: DataFrame) -> DataFrame:
    """Up to four pairs per set, with the outermost of its buckets' least and
    greatest members. They tie most of a large group together, so that few of
    its pairs are left to compare."""
    ends = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = members.join(ends, "bucket").groupBy("node").agg(
        F.min("low").alias("p"), F.max("low").alias("q"), F.min("high").alias("r"), F.max("high").alias("s")
    )
    pairs = met.select("node", F.explode(F.array_distinct(F.array("p", "q", "r", "s"))).alias("other")).where("node <> other")
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def open_groups(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """``node, component, cluster`` for the members of buckets that hold several
    components. Buckets with a common member belong to one cluster."""
    if found is None:
        placed = members.withColumn("component", F.col("node"))
    else:
        placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most")
        .select("bucket", "low")
    )
    met = saved(placed.join(mixed, "bucket").select("node", "component", "low").distinct())
    clusters = components(met.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return met.select("node", "component").distinct().join(clusters.withColumnRenamed("component", "cluster"), "node")


def block_links(groups: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int, length: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """Links between different components of each cluster in ``groups``.

    Two sets of the largest component need no comparison, so only the others are
    compared with all. Both sides are dealt into blocks of some
    ``BLOCK_SHINGLES`` shingles, and a task holds one block of each side. Of a
    set's links with one component, a block returns one.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        seeking = table["seeking"].to_numpy()
        left, right = table.filter(pa.array(seeking)), table.filter(pa.array(~seeking))
        links = [np.zeros((0, 2), np.int64)]
        if left.num_rows and right.num_rows:
            signatures = stacked(right["signature"], length)
            nodes, component, strays = (right[name].to_numpy() for name in ("node", "component", "stray"))
            parts = [np.frombuffer(s, np.uint64) for s in right["shingles"].to_pylist()]
            sizes = np.array([len(part) for part in parts])
            starts = np.cumsum(sizes) - sizes
            known, codes = np.unique(np.concatenate(parts), return_inverse=True)
            for node, own, signature, shingles in zip(
                left["node"].to_pylist(), left["component"].to_pylist(), stacked(left["signature"], length), left["shingles"].to_pylist()
            ):
                others = np.flatnonzero((component != own) & (~strays | (nodes > node)))
                likely = others[surviving(signature, signatures[others], bounds)]
                if not len(likely):
                    continue
                mine = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                held = np.zeros(len(known), np.int64)
                held[at[known[at] == mine]] = 1
                common = np.add.reduceat(held[codes], starts)[likely]
                linked = likely[100 * common >= percent * (len(mine) + sizes[likely] - common)]
                first = linked[np.unique(component[linked], return_index=True)[1]]
                links.append(np.stack([np.full(len(first), node), nodes[first]], axis=1))
        found = np.concatenate(links)
        return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})

    largest = (
        groups.groupBy("cluster", "component").count()
        .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("home"))
    )
    full = full_sets(groups.select("node"), sets, docs, words)
    placed = saved(
        groups.join(small(saved(largest)), "cluster")
        .withColumn("stray", F.col("component") != F.col("home"))
        .join(full, "node")
        .join(sets.select("node", "signature"), "node")
        .select("cluster", "node", "component", "stray", "signature", "shingles")
    )
    size = F.length("shingles") / 8
    blocks = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    dealt = placed.groupBy("cluster").agg(
        blocks(F.sum(F.when(F.col("stray"), size))).alias("rows"), blocks(F.sum(size)).alias("columns")
    )
    dealt = placed.join(small(saved(dealt)), "cluster")
    block = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["cluster", "node", "component", "stray", "signature", "shingles"]
    seeking = dealt.where("stray").select(*columns, F.lit(True).alias("seeking"), block("rows").alias("row"), every("columns").alias("column"))
    sought = dealt.select(*columns, F.lit(False).alias("seeking"), every("rows").alias("row"), block("columns").alias("column"))
    return seeking.unionByName(sought).groupBy("cluster", "row", "column").applyInArrow(compare, LINK)


def set_components(sets: DataFrame, docs: DataFrame, words: int, percent: int, length: int, miss: float) -> DataFrame | None:
    """``node, component`` for the sets that have links, or None without any."""
    bounds = least_matches(length, percent / 100, miss)
    members = sets.select(F.explode("buckets").alias("bucket"), "node")
    likely = saved(likely_pairs(first_pairs(members), sets, length, bounds))
    links = saved(linked_pairs(likely, sets, docs, words, percent))
    found = None if links.isEmpty() else components(links)
    groups = saved(open_groups(members, found))
    if groups.isEmpty():
        return found
    more = saved(block_links(groups, sets, docs, words, percent, length, bounds))
    if found is None or more.isEmpty():
        return found if more.isEmpty() else components(more)
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 28, rows: int = 6, miss: float = 1e-5
) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of
    ``percent`` or more, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id, n_shingles, component_id`` (the least ``doc_id`` of its group),
    ``kept`` (whether that is its own) and ``text_key``. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that repeat an id
    and text are one document. An empty table gives an empty one. With the
    default bands a pair just at the threshold is missed once in 5,000.
    """
    rows_of = saved(sketches(docs, words, bands, rows))
    sets = saved(
        rows_of.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("buckets").alias("buckets"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = set_components(sets, docs, words, percent, bands * rows, miss)
    named = sets.select("set_id", "node", F.col("first.doc_id").alias("first_id"))
    if found is None:
        groups = named.select("set_id", F.col("first_id").alias("component_id"))
    else:
        tied = named.join(found, "node")
        least = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = (
            named.join(found, "node", "left")
            .join(least, "component", "left")
            .select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
        )
    slim = rows_of.select("doc_id", "text_key", "n_shingles", "set_id")
    grouped = slim.where("n_shingles > 0").join(groups, "set_id").drop("set_id")
    alone = slim.where("n_shingles = 0").drop("set_id").withColumn("component_id", F.col("doc_id"))
    return grouped.unionByName(alone).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group."""
    kept = near_duplicates(docs, words, percent).where("kept").withColumnRenamed("text_key", "_text_key")
    return with_decisions(docs, kept.select("doc_id", "_text_key", F.lit(1).alias("_repeat")).distinct(), [])
