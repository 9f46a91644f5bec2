"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words in which each word equals the one ``period`` words
before. Periods up to ``DIRECT`` are found by comparing the text with itself at
each lag. For longer ones every scale of twice the last one marks minimizers: the
least hash in each window of word groups. Inside a run the minimizers repeat at
the distance of its period, so neighbouring equal ones are the seeds from which a
run is extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import text_slices

DIRECT = 8
PART_BYTES = 8 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _spread(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ (x >> np.uint64(29))


def _later(x: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
    """``x`` moved to the left by ``by`` places."""
    return np.append(x[by:], np.full(min(by, len(x)), fill, x.dtype))


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _least_length(period: int, copies: int, words: int) -> int:
    return max(words, copies * period)


def short_runs(words: np.ndarray, copies: int, least: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) with periods up to ``DIRECT``."""
    found, matches = [], {}
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        same = words[period:] == words[:-period]
        starts, ends = _stretches(same, _least_length(period, copies, least) - period)
        for part in (d for d in range(1, period) if period % d == 0):
            whole = matches[part][starts + period] - matches[part][starts] == period
            starts, ends = starts[~whole], ends[~whole]
        if 2 * period <= DIRECT:
            matches[period] = np.append(0, np.cumsum(same))
        found += zip(starts.tolist(), (ends - starts + period).tolist(), [period] * len(starts))
    return found


def seeds(words: np.ndarray, sizes: np.ndarray, copies: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each scale, places and distances of neighbouring equal minimizers.

    The scale of ``scale`` finds periods above it, up to twice as long. It hashes
    groups of ``2 * scale`` words, which can't repeat within a period, and takes
    the least of each ``scale`` groups in a row: a run of four periods holds a
    whole window and the same window one period later. Texts too short for a
    period of the scale are left out.
    """
    at = np.arange(len(words))
    groups = _spread(words.astype(np.uint64) + np.uint64(1))
    length = 1
    scale = DIRECT
    while True:
        long = sizes > copies * scale
        if not long.all():
            kept = np.repeat(long, sizes)
            at, groups, sizes = at[kept], groups[kept], sizes[long]
        if not len(sizes):
            return
        while length < 2 * scale:
            groups = _spread(groups + _spread(_later(groups, length)))
            length *= 2
        least, width = groups, 1
        while width < scale:
            least = np.minimum(least, _later(least, width, fill=2**64 - 1))
            width *= 2
        # the greatest of the minima over all windows that hold a place
        most, width = least[::-1], 1
        while width < scale:
            most = np.maximum(most, _later(most, width))
            width *= 2
        chosen = np.flatnonzero(groups == most[::-1])
        chosen = chosen[np.argsort(groups[chosen], kind="stable")]
        distance = np.diff(chosen)
        equal = (groups[chosen[1:]] == groups[chosen[:-1]]) & (distance > scale) & (distance <= 2 * scale)
        yield scale, at[chosen[:-1][equal]], distance[equal]
        scale *= 2


def _matching(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """First place from ``place`` on, in the direction of ``step``, whose word
    differs from the one ``lag`` later."""
    size = 64
    while True:
        if step > 0:
            part = words[place + lag : place + lag + size]
            differ = words[place : place + len(part)] != part
        else:
            start = max(0, place + 1 - size)
            differ = (words[start : place + 1] != words[start + lag : place + 1 + lag])[::-1]
        if differ.any():
            return place + step * int(differ.argmax())
        place += step * len(differ)
        if len(differ) < size:
            return place
        size *= 2


def long_runs(words: np.ndarray, sizes: np.ndarray, copies: int, least: int) -> list[tuple[int, int, int]]:
    """Runs with periods above ``DIRECT``."""
    found = []
    for _, places, lags in seeds(words, sizes, copies):
        order = np.lexsort((places, lags))
        done, last = 0, 0
        for place, lag in zip(places[order].tolist(), lags[order].tolist()):
            if lag == last and place < done:
                continue
            start = _matching(words, place, lag, -1) + 1
            done, last = _matching(words, place, lag, 1), lag
            if done - start + lag < _least_length(lag, copies, least):
                continue
            block = words[start : start + 2 * lag]
            if not any(lag % d == 0 and (block[:lag] == block[d : lag + d]).all() for d in _divisors(lag)):
                found.append((start, done - start + lag, lag))
    return found


def _divisors(n: int) -> set[int]:
    """``n`` divided by each of its prime factors."""
    found, rest, p = set(), n, 2
    while rest > 1:
        if p * p > rest:
            p = rest
        if rest % p == 0:
            found.add(n // p)
            rest //= p
        else:
            p += 1
    return found


def runs_of(texts: list[list[bytes]], copies: int = 4, least: int = 6) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each list of words, by start and period."""
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers = {word: i for i, word in enumerate({word for words in texts for word in words})}
    words = np.empty(int(sizes.sum()), np.int64)
    ends = starts + sizes - 1
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside] = np.fromiter((numbers[w] for text in texts for w in text), np.int64, len(words) - len(texts))
    # no two texts end alike, so that no run goes on from one to the next
    words[ends] = np.arange(len(numbers), len(numbers) + len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in short_runs(words, copies, least) + long_runs(words, sizes, copies, least):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, with the first period of each run only."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = list(compress(words, np.cumsum(change[:-1]) == 0))
    return b" ".join(words)


def find_repeats(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: all stretches that repeat a
    block of words ``copies`` times or more and have at least ``least`` words,
    and the text with one copy of each block left.

    A run's period is its smallest, and no neighbouring word continues the run.
    Runs may overlap. Words are separated by ASCII white space and compared
    exactly; ``collapsed`` joins them by single spaces. Needs ``doc_id`` and
    ``text``; other columns are ignored. Null and blank texts have no words.
    Repeated rows get equal answers, an empty table gives an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", PART_BYTES):
                texts = [text.split() for text in part.column(1).to_pylist()]
                found = runs_of(texts, copies, least)
                names = ("start", "length", "period")
                runs = [[dict(zip(names, run)) for run in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in names]))),
                        pa.array([collapsed(words, runs).decode() for words, runs in zip(texts, found)], pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def repeat_digests(found: DataFrame) -> DataFrame:
    """The result of :func:`find_repeats` as the number of runs, the longest one
    (the first of equals) and digests of all runs and of the collapsed text."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), lines.alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("run.start")).alias("start"),
        F.col("run.length").alias("length"),
        (-F.col("run.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("run.length") / -F.col("run.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
