"""Exact top-k search by inner product, reading sorted lists in order.

For a query, every vector component is a list of all candidates sorted by what
they add to the score. The lists are read in step from the top. What has been
read bounds each candidate's score from below and above, and a candidate seen in
no list can score no more than the sum of the values just read. Reading ends
when no outsider can reach the k-th best lower bound and few candidates remain;
only those get their final scores.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one task. A task takes its candidates in growing segments, so that the
scores found in the first ones raise the bar for the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"
DEPTHS = (0.25, 0.35, 0.45, 0.55, 0.7, 1.0)


class SortedLists:
    """The candidates of one segment, sorted by each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0).T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1).astype(np.float64)

    def read(self, query: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places ``start`` to ``end`` of each list: candidates, what they add
        above the list's lowest value, and what the last one read adds."""
        up, down, n = np.flatnonzero(query > 0), np.flatnonzero(query < 0), len(self.ids)
        rows = [self.order[up, n - end : n - start], self.order[down, start:end]]
        least = np.concatenate([self.values[up, 0], self.values[down, -1]])
        weight = np.concatenate([query[up], query[down]]).astype(np.float64)
        found = np.concatenate([self.values[up, n - end : n - start], self.values[down, start:end]])
        last = np.concatenate([self.values[up, n - end], self.values[down, end - 1]])
        return np.concatenate(rows), (found - least[:, None]) * weight[:, None], (last - least) * weight

    def lowest(self, query: np.ndarray) -> float:
        """The score of a candidate at the end of every list."""
        return float(np.where(query > 0, query * self.values[:, 0], query * self.values[:, -1]).sum())

    def best(self, query: np.ndarray, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
        """Candidates, with final scores, among which are all of the segment's
        top ``k`` that reach ``bar``."""
        n, read = len(self.ids), 0
        base = self.lowest(query)
        lower = np.full(n, base)
        places = []
        for depth in DEPTHS:
            end = max(read + 1, int(n * depth)) if depth < 1 else n
            if end > n or not query.any():
                break
            who, adds, last = self.read(query, read, end)
            places.append(who)
            lower += np.bincount(who.ravel(), adds.ravel(), n)
            read = end
            outsider = base + last.sum()
            if n > k:
                bar = max(bar, np.partition(lower, n - k)[n - k])
            if outsider >= bar and read < n:
                continue
            seen = np.zeros(n)
            for who in places:
                seen += np.bincount(who.ravel(), np.broadcast_to(last[:, None], who.shape).ravel(), n)
            left = np.flatnonzero(lower + last.sum() - seen >= bar - 0.5)
            if len(left) <= max(k, n // 8) or read == n:
                return self.ids[left], self.vectors[left] @ query
        return self.ids, self.vectors @ query


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((len(x) for x in column), default=0)


def search_blocks(k: int, first_segment: int = 2048):
    """Top ``k`` of a block of candidates for each query of a block."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and candidates.num_rows:
            width = max(1, _width(queries["vector"]), _width(candidates["vector"]))
            asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
            ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width)
            top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
            start, size = 0, first_segment
            while start < len(ids):
                lists = SortedLists(ids[start : start + size], vectors[start : start + size])
                for i, query in enumerate(wanted):
                    held, scores = top[i]
                    # one more than k, since the query may find itself
                    bar = scores[k - 1] if len(scores) >= k else -np.inf
                    who, what = lists.best(query, k + int((lists.ids == asked[i]).sum()), bar)
                    own = who != asked[i]
                    held, scores = np.append(held, who[own]), np.append(scores, what[own])
                    first = np.lexsort((held, -scores))[:k]
                    top[i] = held[first], scores[first]
                start, size = start + size, size * 4
            out = [(np.full(len(held), asked[i]), held, scores) for i, (held, scores) in enumerate(top)]
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def whole_number_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``, without vectors
    that are null or hold a null or non-finite component."""

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def top_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    query_block: int = 1024,
    candidate_block: int = 12_000,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, ties to
    the smaller ``vec_id``; every row except those with the query's own id is a
    candidate.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null or hold a null, NaN or infinite component take no part; of vectors
    of different length the missing components count as 0. Scores are exact
    while they stay below 2 ** 53. Returns ``query_id, rank, vec_id, score``,
    fewer than ``k`` rows if there are fewer candidates.
    """
    whole = whole_number_vectors(vectors, scale)
    queries = whole_number_vectors(vectors.where(is_query), scale)
    rows, asked = whole.count(), queries.count()
    across, down = -(-rows // candidate_block) or 1, -(-asked // query_block) or 1
    mixed = F.xxhash64("vec_id", "vector")
    left = queries.withColumn("down", F.pmod(mixed, F.lit(down))).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    right = whole.withColumn("across", F.pmod(mixed, F.lit(across)).cast("int")).withColumn(
        "down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long")))
    )
    found = (
        left.groupBy("down", "across")
        .cogroup(right.groupBy("down", "across"))
        .applyInArrow(search_blocks(k), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
