"""Benchmark passages in documents, against a plain search of every window."""

from __future__ import annotations

import random

import numpy as np

from tests.llm import plain
from tickwise.llm import passages


def made_up_texts(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    words = [f"w{i}" for i in range(40)] + ["É", "ß9"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 30)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "?!"), (23, items[3][1]), (None, "null id words"), (25, "common")]
    docs = [(0, None), (1, ""), (2, " - \n"), (3, "w1"), (4, " ".join(rng.choices(words, k=30_000)))]
    for i in range(5, 120):
        text = rng.choices(words, k=rng.randint(0, 60))
        cut = (rng.choice(items[:20])[1]).split(" ")
        text[3:3] = cut[rng.randint(0, 4) :] if i % 3 else []
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if w[0] == "w" and i % 2 else w for w in text)))
    return docs + [(200 + i, docs[9][1] + " common") for i in range(30)], items


def test_every_occurrence_is_found(spark, monkeypatch):
    docs, items = made_up_texts(random.Random(4))
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, spans string, items int").repartition(3)
    benchmark = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, doc_id int")
    wanted = plain.passages(docs, [("" if i is None else i, text) for i, text in items], 10)
    # in one block, then in several, with small shards
    for block, shard in ((1 << 20, 1 << 20), (9_000, 5_000)):
        monkeypatch.setattr(passages, "BLOCK_BYTES", block)
        monkeypatch.setattr(passages, "SHARD_BYTES", shard)
        rows = passages.find_passages(table, benchmark).collect()
        got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, list(r["items"])) for r in rows}
        assert len(rows) == len(docs) and got == wanted
        assert all(a.end < b.start for r in rows for a, b in zip(r.spans, r.spans[1:]))
    assert sum(len(hit) for _, hit, _ in wanted.values()) > 1000


def test_digests(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, "Quick brown"), (9, "fox")], "item_id long, text string")
    one, none = sorted(passages.passage_digests(passages.find_passages(docs, items)).collect())
    assert (one.n_words, one.n_hit, one.n_items, one.items_sha256, one.contaminated) == (4, 3, 2, plain.sha("10,9"), True)
    assert (none.n_words, none.n_hit, none.n_items, none.items_sha256, none.contaminated) == (0, 0, 0, plain.sha(""), False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert passages.find_passages(docs.limit(0), items).count() == 0
    assert passages.find_passages(docs, items).first().spans == []


def test_index_ranks_and_positions():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(0, 5, 3000), 0)
    index = passages.FMIndex(symbols)
    for phrase in ([1], [4, 4], [1, 2, 3], [3, 3, 3, 3], [1, 2, 3, 4, 1, 2]):
        padded = np.array([[0] * (6 - len(phrase)) + phrase])
        (low,), (high,) = index.search(padded)
        want = [i for i in range(len(symbols)) if symbols[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want
