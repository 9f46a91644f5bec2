"""A Merkle tree over all documents, with a proof for each.

Every source has a tree over its documents, and a tree over the sources' roots
gives the root of the whole table. Only every few levels are stored. A proof
is read from the top down: each block of stored nodes below one stored node is
hashed up again, the siblings along its paths are given to the nodes of the block,
and the levels in between are dropped. A block is small whatever the size of its
source, so a source that holds most documents is spread over all tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.rows import saved, small

FAN = 3
PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PROOF_TYPE = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes in front,
    or ``-`` if null. ``changed`` gives other values for some of them."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root."""
    siblings = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def proven_root(leaf: str, proof: str = "proof") -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(
        proof, F.col(leaf), lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256)
    )


def _levels(digests: list[str], size: int, kept: int) -> list[list[str]]:
    """A block of nodes and up to ``kept`` levels above it, in a tree of ``size``
    such nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= kept:
        below, size = levels[-1], -(-size // FAN)
        levels.append(
            [hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)]
        )
    return levels


def _block(kept: int) -> Column:
    return F.expr(f"place div {FAN**kept}").alias("block")


def numbered_nodes(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` from 0, and its ``size``.

    All rows are sorted across tasks, so that places follow from the number of
    rows in the tasks before and where each tree begins.
    """
    ordered = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = saved(ordered.withColumn("_task", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()))
    # one row per task
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    shifts = tasks.select("_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    rows = ordered.join(F.broadcast(shifts), "_task").withColumn("place", F.col("_id") + F.col("_shift"))
    trees = small(saved(rows.groupBy(tree).agg(F.min("place").alias("_start"), F.count(F.lit(1)).alias("size"))))
    return rows.join(trees, tree).withColumn("place", F.col("place") - F.col("_start")).drop("_task", "_id", "_shift", "_start")


def stored_levels(nodes: DataFrame, kept: int) -> list[DataFrame]:
    """Every ``kept``-th level over ``nodes`` (tree, place, size, digest), up to
    one node for each tree."""

    def hash_up(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        digests = block.sort_by("place")["digest"].to_pylist()
        top = _levels(digests, first["size"], kept)[-1]
        return pa.table(
            {"tree": [first["tree"]], "place": [first["block"]], "size": [-(-first["size"] // FAN**kept)], "digest": top},
            schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]),
        )

    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        below = levels[-1].select("tree", "place", "size", "digest", _block(kept))
        above = below.groupBy("tree", "block").applyInArrow(hash_up, "tree string, place long, size long, digest string")
        levels.append(saved(above))
    return levels


def with_proofs(below: DataFrame, above: DataFrame, upper: list[str], kept: int) -> DataFrame:
    """Nodes of a stored level with their proofs, from the ``proof`` of the next
    stored level, ``above``, whose columns ``upper`` they take over as well."""
    below = below.withColumn("block", _block(kept))
    result = T.StructType([*below.schema, *(T.StructField(c, T.StringType()) for c in upper)]).add("proof", PROOF_TYPE)
    above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "proof", *upper)

    def prove(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        parent = parent.to_pylist()[0]
        levels = _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), kept)[:-1]
        siblings = [
            [
                {"before": "".join(level[i - i % FAN : i]), "after": "".join(level[i + 1 : i - i % FAN + FAN])}
                for i in range(len(level))
            ]
            for level in levels
        ]
        proofs = [
            [level[i // FAN**height] for height, level in enumerate(siblings)] + parent["proof"]
            for i in range(len(nodes))
        ]
        for name in upper:
            nodes = nodes.append_column(name, pa.array([parent[name]] * len(nodes), pa.string()))
        return nodes.append_column("proof", pa.array(proofs, PROOF))

    groups = below.groupBy("tree", "block").cogroup(above.groupBy("_tree", "_place"))
    return groups.applyInArrow(prove, result).drop("block")


def prove_documents(leaves: DataFrame, kept: int = 6) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` and all further columns of
    ``leaves`` for every row: the root of its source's tree, that of the whole
    table, and the siblings before and after each node on the way there.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (see :func:`leaf_digest`).
    A source's leaves stand in order of ``doc_id``, null first; rows that repeat
    an id in order of ``leaf``. Up to ``FAN`` neighbouring nodes are hashed to
    one, until one is left; a single leaf is its own root. Sources stand in
    bytewise order, null first, and an empty source is one of its own. An empty
    table gives an empty one. Every ``kept``-th level is stored.
    """
    others = [c for c in leaves.columns if c not in ("doc_id", "source", "leaf")]
    row = F.struct("doc_id", "source", *others).alias("row")
    # null sorts before every name
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    nodes = numbered_nodes(leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), row), "tree", "doc_id", "digest")
    documents = stored_levels(nodes.drop("doc_id"), kept)

    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = stored_levels(numbered_nodes(subroots, "tree", "source_tree"), kept)
    top = sources[-1].first()
    proven = sources[-1].withColumn("proof", F.array().cast(PROOF_TYPE))
    for level in reversed(sources[:-1]):
        proven = with_proofs(level, proven, [], kept)
    start = proven.select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot")
    )
    if len(documents) == 1:
        found = documents[0].join(start.drop("place"), "tree")
    else:
        found = saved(start)
        for level in reversed(documents[:-1]):
            found = with_proofs(level, found, ["subroot"], kept)
    root = F.lit(top.digest if top else None).cast("string").alias("root")
    return found.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", root, "proof", *(F.col("row")[c].alias(c) for c in ["source", *others])
    )
