"""Repeated stretches of words, against trying every period at every place."""

from __future__ import annotations

import random

from tests.llm import plain
from tickwise.llm import repeats


def repeating_words(rng: random.Random) -> list[bytes]:
    words = []
    for _ in range(rng.randint(0, 5)):
        kinds = rng.choice([2, 3, 20, 1000])
        block = [b"%d" % rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 6, 8, 9, 15, 16, 17, 31, 33, 40]))]
        copied = (block * rng.choice([1, 3, 4, 5, 7]))[rng.randint(0, 2) :]
        words += copied + [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(0, 4))]
    return words


def test_runs_of_all_periods():
    rng = random.Random(8)
    texts = [repeating_words(rng) for _ in range(150)]
    found = repeats.runs_of(texts)
    assert found == [plain.runs(words, 4, 6) for words in texts]
    assert sum(period > repeats.DIRECT for runs in found for _, _, period in runs) > 30


def test_a_long_period_in_a_very_long_text():
    rng = random.Random(9)
    block, other = ([b"%d" % rng.randrange(9999) for _ in range(n)] for n in (30_001, 50_000))
    words = other + block * 5 + block[:7]
    (start, length, period), = repeats.runs_of([words])[0]
    assert period == len(block) and start <= len(other) and start + length == len(words)
    assert len(repeats.collapsed(words, [(start, length, period)]).split()) == start + period


def test_documents(spark):
    once, line = "a b c d e f g", "to be or not "
    rows = [(1, once), (2, line * 5 + "end"), (3, None), (4, ""), (5, " \n"), (6, "x " * 6), (6, "x " * 6), (None, "x " * 9)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = repeats.find_repeats(table)
    got = sorted([(r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()])
    assert got == [
        (0, [], "x " * 9), (1, [], once), (2, [(0, 20, 4)], "to be or not end"), (3, [], ""), (4, [], ""), (5, [], ""),
        (6, [(0, 6, 1)], "x"), (6, [(0, 6, 1)], "x"),
    ]
    assert repeats.find_repeats(table.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    text = "a b " * 4 + "| " + "c d e " * 5 + "| " + "f " * 15
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(repeats.repeat_digests(repeats.find_repeats(table)).collect())
    assert tuple(one)[:6] == (1, 3, 9, 15, 3, 5000)
    assert one.runs_sha256 == plain.sha("0,8,2\n9,15,3\n25,15,1\n") and one.collapsed_sha256 == plain.sha("a b | c d e | f")
    assert tuple(none) == (2, 0, None, None, None, None, plain.sha(""), plain.sha(""))
