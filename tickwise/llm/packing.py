"""Packing documents into sequences of a fixed number of tokens.

A document's tokens are cut into full sequences and a rest. The rests are dealt
at random into groups of bounded size; each group packs its own by first-fit
decreasing, where a tournament tree over the sequences' free space finds the
first one with room.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, text_slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
CACHED_WORDS = 400_000
PART_BYTES = 2 << 20
STOPS = (".", ",")
SAMPLE = ["One, two", "three.", "x-1", "Ünder"]


class WordTokens:
    """Token ids of whole texts. Where a tokenizer drops white space and never
    joins words across it, each word is tokenized once and then looked up; others
    get whole texts.

    New words are tokenized together. Where the vocabulary marks the tokens that
    end a word, the marks tell the words' ids apart again. A word with a full
    stop or comma behind it is put together from both.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        mark = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        # whether case makes no difference to the tokenizer
        self.lower = self.tokenized(["ABC"])[0].tolist() == self.tokenized(["abc"])[0].tolist()
        one, each = self.tokenized([" ".join(SAMPLE) + "\n"])[0], self.tokenized(SAMPLE)[0]
        self.by_word = one.tolist() == each.tolist()
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.at, self.n = np.zeros((2, 1 << 16), np.int64)
        self.keep(list(STOPS), *self.tokenized(list(STOPS)))

    def tokenized(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        n = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, n.sum()), n

    def together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, which end one token each."""
        ids, _ = self.tokenized([" ".join(words)])
        ends = np.flatnonzero(self.ends[ids])
        return (ids, np.diff(ends + 1, prepend=0)) if len(ends) == len(words) else self.tokenized(words)

    def learn(self, words: list[str]) -> None:
        letters, stopped, other = {}, [], []
        for word in words:
            core = word[:-1] if word[-1:] in STOPS else word
            if not core.lower().isalpha():
                other.append(word)
                continue
            if core not in self.place:
                letters[core] = None
            if core is not word:
                stopped.append(word)
        if letters:
            self.keep(list(letters), *self.together(list(letters)))
        if other:
            self.keep(other, *self.tokenized(other))
        if stopped:
            pairs = np.array([(self.place[word[:-1]], self.place[word[-1]]) for word in stopped])
            self.keep(stopped, self.gathered(pairs.ravel()), self.n[pairs].sum(axis=1))

    def gathered(self, rows: np.ndarray) -> np.ndarray:
        """Ids of the known words ``rows`` in a row."""
        n = self.n[rows]
        ends = np.cumsum(n)
        return self.ids[np.repeat(self.at[rows] - (ends - n), n) + np.arange(ends[-1])]

    def keep(self, words: list[str], ids: np.ndarray, n: np.ndarray) -> None:
        known = len(self.place)
        while known + len(words) > len(self.n):
            self.at, self.n = np.append(self.at, self.at), np.append(self.n, self.n)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, self.ids)
        self.ids[self.used : self.used + len(ids)] = ids
        self.n[known : known + len(n)] = n
        self.at[known : known + len(n)] = self.used + np.cumsum(n) - n
        self.used += len(ids)
        self.place.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``texts`` in a row, and how many each has."""
        if not self.by_word:
            return self.tokenized(texts)
        split = [(t.lower() if self.lower and t.isascii() else t).replace("\n", " ").split(" ") for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.place) > CACHED_WORDS:
            self.forget()
        if new := [word for word in set(words) if word not in self.place]:
            self.learn(new)
        rows = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        return self.gathered(rows), np.add.reduceat(self.n[rows], np.cumsum(sizes) - sizes)


_TOKENS: dict[str, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The words known so far, which all tasks of a Python worker share."""
    if definition not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[definition] = WordTokens(definition)
    return _TOKENS[definition]


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` tokens, with the checksum of their ids.
    ``tokenizer`` is the text of a tokenizers definition."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition.value)
        for part in (part for batch in batches for part in text_slices(batch, "text", PART_BYTES)):
            rows = []
            found, counts = tokens.encode(part.column(1).to_pylist())
            ends = np.cumsum(counts)
            for doc_id, first, last in zip(part.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                ids = np.append(found[first:last], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length. ``tree[1]`` is the most free space of any
    bin; from each node the left child wins if it has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths >= size).sum())
    bins[order[:full]] = np.arange(full)
    rest = order[full:]
    leaves = 1 << max(0, int(len(rest) - 1).bit_length())
    tree = [size] * (2 * leaves)
    for item, length in zip(rest.tolist(), lengths[rest].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        bins[item], offsets[item] = full + node - leaves, size - tree[node]
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, group_pieces: int = 20_000, seed: int = 5
) -> DataFrame:
    """Pieces of every document placed in sequences of at most ``size`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or blank
    text is the end token alone. Repeated rows are packed as often as they
    occur. Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``; an empty table gives an empty one. Groups hold about
    ``group_pieces`` pieces, whatever the size of the table.
    """
    pieces = saved(cut_documents(docs, tokenizer, size, end_id).withColumn("_deal", F.rand(seed)))
    groups = -(-pieces.count() // group_pieces) or 1

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), size)
        return group.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets).drop(columns=["_deal", "_group"])

    dealt = pieces.withColumn("_group", F.floor(F.col("_deal") * groups))
    return dealt.groupBy("_group").applyInPandas(pack, PIECES + ", sequence_id long, offset long")
