"""Removing lines that many documents repeat.

The hashes of all long lines are range-partitioned and sorted by hash, then by
document from the highest id down, then by position, so that even a line of every
second document spreads over many tasks. Each task streams its rows once: of a
line it holds back at most ``min_docs - 1`` documents, and as soon as one more
appears all but the first document lose the line. Only a task's first and last
line may go on in a neighbouring task; a few totals per task settle those.

The answer is a compressed bitmap of lines to keep per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved, text_key

LINES = "hash long, hash2 long, doc_id long, _text_key long, line int"
FOUND = LINES + ", state int, docs long"
DROPPED, OPEN, TOTAL = 0, 1, 2
SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters or more. A key is
    the line stripped of ASCII white space, with A-Z lower-cased."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, places = [], [], []
            for row, text in enumerate(batch.column(2)):
                for place, line in enumerate(text.as_py().split(b"\n")):
                    if len(line) < min_chars:
                        continue
                    line = line.strip(SPACE).lower()
                    if len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(line))
                        rows.append(row)
                        places.append(place)
            pair = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), batch.column(0).take(at), batch.column(1).take(at),
                 pa.array(places, pa.int32())],
                names=["hash", "hash2", "doc_id", "_text_key", "line"],
            )

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        text_key().alias("_text_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return rows.mapInArrow(hashes, LINES)


class _Run:
    """The line being streamed: how many documents held it so far, the first of
    them, and rows held back until ``min_docs`` is reached."""

    def __init__(self, key: tuple[int, int], first: bool):
        self.key, self.first = key, first
        self.docs, self.top, self.last, self.held = 0, None, None, []


def repeated_lines(min_docs: int):
    """Streams sorted line hashes. Emits rows to drop, rows of lines that may go
    on in a neighbouring task, and those lines' totals."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: _Run | None = None
        out: list[tuple] = []

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64()]
            names = ["hash", "hash2", "doc_id", "_text_key", "line", "state", "docs"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def close(last: bool) -> None:
            if run.first or last:
                if not run.first and run.docs < min_docs:
                    out.extend((*run.key, *row, OPEN, 0) for row in run.held)
                out.append((*run.key, run.top, 0, 0, TOTAL, run.docs))

        for batch in batches:
            hash1, hash2, doc = (batch.column(i).to_numpy() for i in range(3))
            n = len(hash1)
            if n == 0:
                continue
            starts = np.flatnonzero(np.r_[True, (hash1[1:] != hash1[:-1]) | (hash2[1:] != hash2[:-1])])
            ends = np.append(starts[1:], n)
            # lines in between with too few rows need no look
            look = ends - starts >= min_docs
            look[[0, -1]] = True
            for start, end in zip(starts[look].tolist(), ends[look].tolist()):
                key = (int(hash1[start]), int(hash2[start]))
                if run is None or run.key != key:
                    if run is not None:
                        close(last=False)
                    run = _Run(key, first=run is None)
                part = batch.slice(start, end - start)
                for d, text, line in zip(doc[start:end].tolist(), part.column(3).to_pylist(), part.column(4).to_pylist()):
                    if d != run.last:
                        run.docs, run.last = run.docs + 1, d
                        run.top = d if run.top is None else run.top
                    if run.first:
                        out.append((*key, d, text, line, OPEN, 0))
                    elif run.docs < min_docs:
                        run.held.append((d, text, line))
                    else:
                        out.extend((*key, *row, DROPPED, 0) for row in run.held if row[0] != run.top)
                        run.held = []
                        out.append((*key, d, text, line, DROPPED, 0))
            yield flush(out)
            out = []
        if run is not None:
            close(last=True)
        yield flush(out)

    return stream


def line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, _text_key, keep``: for each document that loses lines, the
    compressed bitmap of those it keeps (bits beyond its end are 1).

    A line of ``min_chars`` characters or more that occurs in ``min_docs``
    documents or more stays only in the one with the highest id. A null id
    counts as the lowest. Rows with the same id count as one document.
    """
    hashes = line_hashes(docs, min_chars)
    order = [F.col("hash"), F.col("hash2"), F.col("doc_id").desc()]
    ordered = hashes.repartitionByRange(*order).sortWithinPartitions(*order, "_text_key", "line")
    found = saved(ordered.mapInArrow(repeated_lines(min_docs), FOUND))
    # at most two lines per task are open
    totals = (
        found.where(F.col("state") == TOTAL)
        .groupBy("hash", "hash2")
        .agg(F.sum("docs").alias("_docs"), F.max("doc_id").alias("_top"))
        .where(F.col("_docs") >= min_docs)
    )
    settled = found.where(F.col("state") == OPEN).join(F.broadcast(totals), ["hash", "hash2"]).where("doc_id <> _top")
    columns = ["doc_id", "_text_key", "line"]
    dropped = found.where(F.col("state") == DROPPED).select(*columns).unionByName(settled.select(*columns))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch.column(2):
                gone = np.asarray(lines.values)
                keep = np.ones((int(gone.max()) // 8 + 1) * 8, bool)
                keep[gone] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(maps, pa.binary())], names=["doc_id", "_text_key", "keep"]
            )

    by_doc = dropped.groupBy("doc_id", "_text_key").agg(F.collect_set("line").alias("lines"))
    return by_doc.mapInArrow(pack, "doc_id long, _text_key long, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text of the lines to keep, the number of lines and of those dropped."""
    if keep is None:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone)


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    right = bitmaps.select(F.col("doc_id").alias("_d_id"), F.col("_text_key").alias("_d_key"), F.col("keep").alias("_keep"))
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))) == F.col("_d_id")) & (text_key() == F.col("_d_key"))
    return docs.join(right, same, "left")


def line_report(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every row: the lines that
    its text has, those it loses, and the digest of the rest joined by newlines.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is one empty line. An empty table gives an empty one.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, keep in zip(batch.column(1), batch.column(2)):
                kept, lines, gone = kept_lines(text.as_py(), keep.as_py())
                rows.append((lines, gone, hashlib.sha256(kept).hexdigest()))
            lines, gone, digests = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    joined = _with_bitmaps(docs.select("doc_id", "text"), line_bitmaps(docs, min_chars, min_docs))
    rows = joined.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("_keep").alias("keep")
    )
    return rows.mapInArrow(report, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text`` (and ``n_chars``
    counted anew, if present). Documents left without any text by this go; those
    that had none before stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            keeps = batch.column(batch.num_columns - 1)
            texts = [
                text.as_py() if keep.as_py() is None else kept_lines(text.as_py().encode(), keep.as_py())[0].decode()
                for text, keep in zip(batch.column(at), keeps)
            ]
            columns = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(batch.num_columns - 1)]
            whole = pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])
            stays = [keep.as_py() is None or bool((text or "").strip()) for text, keep in zip(texts, keeps)]
            yield whole.filter(pa.array(stays, pa.bool_()))

    joined = _with_bitmaps(docs, line_bitmaps(docs, min_chars, min_docs)).select(*docs.columns, "_keep")
    result = joined.mapInArrow(cut, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return result
