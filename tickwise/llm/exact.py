"""Exact deduplication of whole texts.

A first pass over the text digests fills two Bloom filters of possibly repeated
digests; a second pass tests every digest against them. Only the digests that
both filters report are grouped, all others pass straight through. Building a
filter shuffles a small row for nearly every digest, but no digest itself.

A filter divides the digests over 64-bit cells. A cell whose row count exceeds
the number of bits its rows set must hold a repeat (or a collision of two
digests), so one count and one ``bit_or`` per cell tell which cells to report.
The number of cells follows the number of rows, so that few unrepeated digests
are reported however large the table is. The reported cells are packed into bitmaps
that every executor holds, 256 MB at most: beyond ten billion rows or so more
unrepeated digests are grouped, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved

SPACE = " \t\n\x0b\x0c\r"
BITMAP_BITS = 15
ROWS_PER_CELL = 4
MOST_CELL_BITS = 31


def filter_bits(rows: int) -> int:
    """Binary logarithm of the number of cells for a table of ``rows`` rows."""
    return min(MOST_CELL_BITS, max(BITMAP_BITS, (rows // ROWS_PER_CELL).bit_length()))


def without_space(text: Column) -> Column:
    for char in SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _cell(seed: int, cell_bits: int) -> tuple[Column, Column]:
    """Cell number and bit within it of a digest, under the hash of ``seed``."""
    mixed = F.xxhash64(F.col("text_sha256"), F.lit(seed))
    cell = mixed.bitwiseAND(F.lit((1 << cell_bits) - 1))
    return cell, F.shiftrightunsigned(mixed, 58).cast("int")


def repeat_filter(digests: DataFrame, seed: int, cell_bits: int) -> DataFrame:
    """Bitmaps (``bitmap``, ``bits``) of the cells that may hold a repeated
    digest: at most ``2 ** cell_bits / 8`` bytes in all."""
    cell, bit = _cell(seed, cell_bits)
    cells = (
        digests.select(cell.alias("cell"), F.expr("1L").alias("one"), bit.alias("bit"))
        .select("cell", F.call_function("shiftleft", "one", "bit").alias("mask"))
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("rows"), F.bit_or("mask").alias("seen"))
        .where(F.col("rows") > F.bit_count("seen"))
    )
    return cells.groupBy(F.shiftright("cell", BITMAP_BITS).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("cell").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))).alias("bits")
    )


def _reported(digests: DataFrame, bitmaps: DataFrame, seed: int, cell_bits: int) -> DataFrame:
    """``digests`` with ``reported_<seed>``: whether the filter holds their cell."""
    cell, _ = _cell(seed, cell_bits)
    place = cell.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.pow(F.lit(2), place.bitwiseAND(F.lit(7))).cast("int")
    held = F.coalesce(byte.cast("int").bitwiseAND(bit) != 0, F.lit(False))
    joined = digests.join(
        F.broadcast(bitmaps), F.shiftright(cell, BITMAP_BITS) == bitmaps["bitmap"], "left"
    )
    return joined.withColumn(f"reported_{seed}", held).drop("bitmap", "bits")


def with_reports(digests: DataFrame, cell_bits: int) -> DataFrame:
    """``digests`` with ``reported``: whether both filters hold their cells."""
    tested = digests
    for seed in (1, 2):
        tested = _reported(tested, repeat_filter(digests, seed, cell_bits), seed, cell_bits)
    both = F.col("reported_1") & F.col("reported_2")
    return tested.withColumn("reported", both).drop("reported_1", "reported_2")


def exact_duplicates(docs: DataFrame, cell_bits: int | None = None) -> DataFrame:
    """Groups of documents whose texts are equal once all ASCII white space is
    deleted. Of a group the row with the most characters stays, then the one
    with the smallest ``doc_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty, and all empty texts form one group. Rows that repeat both
    id and text get equal answers. The filters have ``2 ** cell_bits`` cells, by
    default as many as the table needs. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256`` for every row; an empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = saved(
        docs.select(
            "doc_id",
            F.length(text).cast("long").alias("n_chars"),
            F.sha2(without_space(text), 256).alias("text_sha256"),
        )
    )
    tested = saved(with_reports(digests, cell_bits or filter_bits(digests.count())))
    single = tested.where("not reported").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    rows = tested.where("reported").select("doc_id", "n_chars", "text_sha256")
    # saved, so that the join below can split the rows of a large group
    groups = saved(
        rows.groupBy("text_sha256").agg(
            F.min(F.struct((-F.col("n_chars")).alias("rank"), "doc_id")).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        )
    )
    grouped = rows.join(groups, "text_sha256").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == -F.col("best.rank"))).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(grouped)
