"""Proofs of a document's place in the manifest, against whole trees in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tickwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, proof int"


def leaf(row: tuple) -> str:
    return plain.sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def number(doc_id: int | None) -> int:
    return -1 if doc_id is None else doc_id


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = {None: 7, "": 1, "a": 700, "é": 28, "b": 3, "Z": 81, "lone": 1}
    sizes = [(source, i) for source, n in sources.items() for i in range(n)]
    out = [(n * 7 % 1000, source, None if i % 5 == 0 else "en", i, f"É text {i}\n" if i % 3 else None) for n, (source, i) in enumerate(sizes)]
    return [(*row, "x", 1) for row in out + [(None, "b", None, None, None), out[3], out[3]]]


@pytest.mark.parametrize("kept", [2, 6])
def test_proofs(spark, rows, kept):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.leaf_digest()).select("doc_id", "source", "leaf", "tree")
    found = manifest.prove_documents(leaves, kept).withColumn("again", manifest.proven_root("leaf"))
    got = sorted((number(r.doc_id), r.leaf, r.subroot, r.root, list(map(tuple, r.proof)), r.again, r.tree) for r in found.collect())
    groups = {}
    for row in sorted(rows, key=lambda r: (number(r[0]), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain.hashed_up([leaf(r) for r in groups[name]]) for name in names]
    top = plain.hashed_up([tree[-1][0] for tree in trees])
    root = top[-1][0]
    want = [
        (number(r[0]), leaf(r), tree[-1][0], root, plain.siblings(tree, i) + plain.siblings(top, at), root, "x")
        for at, (name, tree) in enumerate(zip(names, trees))
        for i, r in enumerate(groups[name])
    ]
    assert got == sorted(want)


def test_changed_documents_are_caught(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = manifest.leaf_digest(text=F.upper("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest().alias("leaf"), changed.alias("now"), "text")
    found = manifest.prove_documents(leaves).withColumn("again", manifest.proven_root("now"))
    assert found.where("(again = root) = (text is not null)").count() == 0


def test_small_tables(spark, rows):
    leaves = spark.createDataFrame(rows[9:10], SCHEMA).withColumn("leaf", manifest.leaf_digest()).select("doc_id", "source", "leaf")
    row = manifest.prove_documents(leaves).first()
    assert row.leaf == row.subroot == row.root == leaf(rows[9]) and row.proof == []
    assert manifest.prove_documents(leaves.limit(0)).count() == 0
