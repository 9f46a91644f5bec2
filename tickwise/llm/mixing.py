"""Mixing sources to target weights by systematic sampling.

Every source gets a weight and with it a share of all words. A source can give
at most ``max_repeat`` times its own words; what it can't give goes to the
others by weight. Within a source the documents' expected copies are summed up
in random order, one random offset is added, and a document is taken once for each
whole number that its sum crosses. Of a few dozen evenly spread offsets that begin
at a random one, the source takes the one that comes closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, small, text_key, with_decisions
from tickwise.operators.sequence import rank_within

OFFSETS = 32
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """``source, source_size, target`` from documents' ``source, size``.

    Sources are numbered by code point, null last, and take ``weights`` in
    turn. Sorted by the words per weight at which they reach their limit, the
    limited sources come first, and the first that stays below its limit gives
    the words per weight of all others. Works on one row per source.
    """
    every = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int"))).withColumn(
        "limit", F.col("source_size").cast("double") * max_repeat
    )
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left_words = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighed.withColumn("level", left_words / left_weight)
    open_from = F.when(
        F.col("limit") > F.col("level") * F.col("weight"),
        F.struct((F.col("limit") / F.col("weight")).alias("at"), (-F.col("level")).alias("level")),
    )
    level = -F.min(open_from).over(every)["level"]
    return shared.withColumn(
        "target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3, seed: int = 17
) -> DataFrame:
    """How often each document enters the mix.

    Needs ``doc_id, source, text``; other columns are ignored. A null or blank
    text has size 0 and is taken like any other of its source; a null source is
    a source. Equal inputs and seed give equal answers in every run. Returns
    per row ``doc_id, source, _text_key, size, source_size, target, copies,
    taken``; an empty table gives an empty one.
    """
    sizes = saved(
        docs.select(
            "doc_id",
            "source",
            text_key().alias("_text_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    order = F.struct(F.xxhash64("doc_id", "_text_key", F.lit(seed)).alias("shuffle"), "doc_id")
    named = sizes.withColumn("group", F.struct(F.col("source").isNull().alias("none"), "source"))
    ranked = rank_within(named.withColumn("order", order), "group", "order", "place")
    targets = source_targets(ranked, weights, max_repeat).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
        (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)).alias("first_offset"),
    )
    placed = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))

    def copies(nth: Column) -> Column:
        offset = (F.col("first_offset") + nth / float(OFFSETS)) % 1
        return F.floor(F.col("place") * F.col("rate") + offset) - F.floor((F.col("place") - 1) * F.col("rate") + offset)

    taken = [F.sum(copies(F.lit(i)) * F.col("size")) for i in range(OFFSETS)]
    misses = [F.struct(F.abs(total - F.max("target")).alias("words"), F.lit(i).alias("nth")) for i, total in enumerate(taken)]
    closest = placed.groupBy("group").agg(F.least(*misses)["nth"].alias("nth"))
    return (
        placed.join(small(saved(closest)), "group")
        .withColumn("copies", copies(F.col("nth")))
        .select(
            "doc_id",
            "source",
            "_text_key",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    same = Window.partitionBy("doc_id", "_text_key").orderBy("_text_key")
    taken = mix_sources(docs, weights, max_repeat).withColumn("_repeat", F.row_number().over(same))
    chosen = taken.where(F.col("copies") > 0).withColumnRenamed("copies", "_copies")
    rows = with_decisions(docs, chosen, ["_copies"])
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)
