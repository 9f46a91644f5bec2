"""Finding the passages of a benchmark inside training documents.

Each task cuts its documents into shards of a few megabytes and indexes the words
of each shard in an FM-index: the words before all suffixes in sorted order, held
as a wavelet matrix whose ranks extend a phrase word by word to the left, and the
positions of every few suffixes. All windows of the benchmark are searched in the
index at once, their places are read off the sampled positions, and overlapping
places merge into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, text_slices

# A-Z lower-cased, a-z, 0-9 and all bytes beyond ASCII kept, the rest blank
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SPANS = "array<struct<start: long, end: long>>"
FOUND = f"doc_id long, text binary, n_words long, spans {SPANS}, items array<string>"
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 32 << 20
LOCATED = 1 << 21


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in sorted order. Zeros are
    separators: each differs from all others, the earlier one being smaller.

    Suffixes are sorted by their first few symbols, and those still tied by the
    ranks of what follows, which doubles the compared length each time.
    """
    n = len(symbols)
    separators = np.cumsum(symbols == 0)
    ranked = np.where(symbols == 0, separators - 1, symbols + separators[-1])
    bits = int(ranked.max()).bit_length()
    compared = min(n, max(1, 62 // bits))
    key = ranked.copy()
    for i in range(1, compared):
        key <<= bits
        key[: n - i] |= ranked[i:]
    order = np.argsort(key)
    slots, rank = np.arange(n), np.zeros(n, np.int64)
    key = key[order]
    while True:
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(heads, append=len(key))
        group = np.repeat(slots[heads], counts)
        rank[order[slots]] = group
        tied = np.repeat(counts > 1, counts)
        slots, group = slots[tied], group[tied]
        if not len(slots):
            return order
        key = group * n + rank[np.minimum(order[slots] + compared, n - 1)]
        within = np.argsort(key)
        order[slots], key = order[slots][within], key[within]
        compared *= 2


class FMIndex:
    """Finds phrases in a sequence of symbols. Symbol 0 separates texts and is in
    no phrase; the sequence ends with it."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 4):
        order = suffix_order(symbols)
        self.n = len(symbols)
        before = symbols[order - 1]
        # a walk to the left never passes a separator
        sampled = (order % sample_every == 0) | (before == 0)
        self.sampled_rows, self.sampled_at = np.flatnonzero(sampled), order[sampled]
        self.bits = int(symbols.max()).bit_length()
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (before >> level & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(self.n - int(self.ones[-1][-1]))
            before = np.concatenate([before[~bit], before[bit]])
        counts = np.bincount(symbols, minlength=1 << self.bits)
        every = np.arange(1 << self.bits)
        self.first = np.cumsum(counts) - counts
        self.first = self.first - self._sink(every, np.zeros_like(every))

    def _sink(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            row = np.where(symbol >> level & 1, zeros + ones[row], row - ones[row])
        return row

    def extend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Bounds of the suffixes that start with ``symbol`` and go on as those
        below the bounds ``row``."""
        return self.first[symbol] + self._sink(symbol, row)

    def previous(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes one symbol longer."""
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[row + 1] - ones[row]
            row = np.where(bit, zeros + ones[row], row - ones[row])
            symbol = symbol << 1 | bit
        return self.first[symbol] + row

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of each phrase, a row of symbols with
        zeros in front of short ones. Symbol -1 is a word the index lacks."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        high[(phrases < 0).any(axis=1)] = 0
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbol = phrases[live, column]
            low[live], high[live] = self.extend(symbol, low[live]), self.extend(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``."""
        found, todo, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            near = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            known = self.sampled_rows[near] == rows
            found[todo[known]] = self.sampled_at[near[known]] + steps
            todo, rows, steps = todo[~known], self.previous(rows[~known]), steps + 1
        return found


class Phrases:
    """A block of windows: their words as numbers from 1, and whose they are."""

    def __init__(self, pairs: list[tuple[str, str]], window: int):
        self.items: dict[str, list[str]] = {}
        for phrase, item in pairs:
            self.items.setdefault(phrase, []).append(item)
        split = [phrase.encode().split(b" ") for phrase in self.items]
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for words in split for w in words}), 1)}
        self.owners = list(self.items.values())
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.symbols = np.zeros((len(split), window), np.int64)
        for row, words in enumerate(split):
            self.symbols[row, window - len(words) :] = [self.vocabulary[w] for w in words]
        del self.items

    def occurrences(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrase numbers and positions of all occurrences, in bounded parts.

        Words of no phrase can't be inside an occurrence, so each stretch of them
        is indexed as one separator.
        """
        kept = np.flatnonzero((symbols > 0) | np.append(True, symbols[:-1] > 0))
        index = FMIndex(symbols[kept])
        low, high = index.search(self.symbols)
        found = np.flatnonzero(low < high)
        counts = high[found] - low[found]
        ends = np.cumsum(counts)
        for start in range(0, int(counts.sum()), LOCATED):
            number = np.arange(start, min(start + LOCATED, int(ends[-1])))
            which = np.searchsorted(ends, number, side="right")
            rows = high[found[which]] - (ends[which] - number)
            yield found[which], kept[index.locate(rows)]


def _windows(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                for start in range(max(1, len(words) - window + 1) if words else 0):
                    pairs.add((b" ".join(words[start : start + window]).decode(), item))
            phrases, items = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(items, pa.string())], names=["phrase", "item"])

    return cut


def _search(block, last: bool):
    def spans_of(texts: list[bytes], before: list[tuple], phrases: Phrases) -> list[tuple]:
        """Number of words, merged spans and items for each text of a shard."""
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            words += words_of(text)
            words.append(b"")
        starts = np.array([*starts, len(words)])
        symbols = np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words))
        change = np.zeros(len(words) + 1, np.int64)
        items = [set(known) for _, known in before]
        for doc, (spans, _) in enumerate(before):
            for span in spans:
                change[starts[doc] + span["start"]] += 1
                change[starts[doc] + span["end"]] -= 1
        if symbols.any():
            for phrase, at in phrases.occurrences(symbols):
                change += np.bincount(at, minlength=len(change)) - np.bincount(at + phrases.lengths[phrase], minlength=len(change))
                docs = np.searchsorted(starts, at, side="right") - 1
                for pair in np.unique(docs * len(phrases.owners) + phrase).tolist():
                    items[pair // len(phrases.owners)].update(phrases.owners[pair % len(phrases.owners)])
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        spans = [[] for _ in texts]
        for doc, start, end in zip((np.searchsorted(starts, edges[::2], side="right") - 1).tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            spans[doc].append({"start": start - int(starts[doc]), "end": end - int(starts[doc])})
        return [(int(n) - 1, span, sorted(known)) for n, span, known in zip(np.diff(starts), spans, items)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for part in text_slices(batch, "text", SHARD_BYTES):
                texts = part.column(1).to_pylist()
                before = list(zip(part.column(3).to_pylist(), part.column(4).to_pylist()))
                n_words, spans, items = zip(*spans_of(texts, before, phrases))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.nulls(len(part), pa.binary()) if last else part.column(1),
                        pa.array(n_words, pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=part.schema.names,
                )

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every row of ``docs``: the stretches
    of words, numbered from 0 with the end excluded, that repeat ``window``
    words in a row of a benchmark item, and the ids of those items as strings.

    Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased.
    An item of fewer words is searched as a whole. ``docs`` needs ``doc_id`` and
    ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Null and empty texts have no words, neither to find nor to be found
    in. Repeated rows get equal answers, items with a null id count as ``""``.
    Without documents the result is empty, without items nothing is found.

    A benchmark beyond ``BLOCK_BYTES`` of windows is searched in blocks.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text)
    pairs = saved(items.mapInArrow(_windows(window), "phrase string, item string").distinct())
    total = pairs.agg(F.sum(F.octet_length("phrase") + F.octet_length("item"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    found = docs.select(
        F.col("doc_id").cast("long"),
        text,
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(blocks):
        block = pairs.where(F.pmod(F.xxhash64("phrase", "item"), F.lit(blocks)) == i).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(row) for row in block], window))
        last = i == blocks - 1
        found = found.mapInArrow(_search(phrases, last), FOUND)
        found = found if last else saved(found)
    return found.drop("text")


def passage_digests(found: DataFrame) -> DataFrame:
    """The result of :func:`find_passages` as counts and a digest of the items."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
