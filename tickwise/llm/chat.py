"""Formatting conversations for training.

Each turn becomes ``<|im_start|>role``, a newline, its text and ``<|im_end|>``.
A visitor flattens typed content parts in order: text is escaped, and images,
audio and documents become placeholders whose attachment and token count are
recorded beside the text. In text, ``\\`` and the ``<|`` of control strings are
escaped with ``\\``, so no text can end a turn, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
HEADER = r"(?s)^(?:[^\\\n]|\\.)*+"


def escaped(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\\n"))


def text_parts(text: Column) -> Column:
    """A plain text as the only content part of its turn."""
    none = F.lit(None)
    return F.array(
        F.struct(
            F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("int").alias("tokens")
        )
    )


def flattened(parts: Column) -> Column:
    """The text of a turn: parts in order, attachments as placeholders."""
    visit = lambda part: F.when(F.coalesce(part["type"], F.lit("text")) == "text", escaped(part["text"])).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"[^A-Za-z0-9_]", "_"), F.lit("|>"))
    )
    return F.array_join(F.transform(F.coalesce(parts, F.array()), visit), "")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments,
    attachment_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of ``type,
    text, ref, tokens``. Turns are put in order of ``turn``, null first; rows
    with the same turn by role and text, repeated rows staying. Null roles and
    texts count as empty, a null part type as text. ``loss_spans`` are start and
    length, in characters of ``formatted``, of what assistants say. An
    attachment counts its own ``tokens``, else those usual for its type. A null
    ``conv_id`` is a conversation. A conversation becomes one row, so its turns
    meet in one task.
    """
    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    usual = F.create_map(*[F.lit(x) for pair in PART_TOKENS.items() for x in pair])
    attached = F.transform(
        F.filter("parts", lambda p: F.coalesce(p["type"], F.lit("text")) != "text"),
        lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], usual[p["type"]], F.lit(0)).alias("tokens")
        ),
    )
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            flattened(F.col("parts")).alias("body"),
            F.length(head).alias("head"),
            F.coalesce(attached, F.array()).alias("attached"),
        ).alias("row"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    ended = len(END)
    spans = F.aggregate(
        "rows",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, r: F.struct(
            (state["at"] + r["head"] + F.length(r["body"]) + ended).alias("at"),
            F.when(
                r["role"] == "assistant",
                F.concat(
                    state["spans"],
                    F.array(F.struct((state["at"] + r["head"]).alias("start"), F.length(r["body"]).alias("length"))),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
    )
    write = lambda r: F.concat(F.lit(START), _role(r["role"]), F.lit("\n"), r["body"], F.lit(END))
    attachments = F.flatten(F.transform("rows", lambda r: r["attached"]))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("rows", write), "").alias("formatted"),
        spans["spans"].alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """``role, text`` of each turn, read from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def read(piece: Column) -> Column:
        rest = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        role = F.regexp_extract(rest, HEADER, 0)
        return F.struct(
            unescaped(role).alias("role"),
            unescaped(F.substring(rest, F.length(role) + 2, F.length(rest))).alias("text"),
        )

    return F.transform(pieces, read)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What a formatted conversation gives when read back: ``conv_id, n_turns,
    turns_sha256`` (role, newline, text, newline of each turn), ``loss_chars,
    loss_sha256`` (all text under the loss mask), ``formatted_chars``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    said = F.transform(
        "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    read = chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.array_join(said, "").alias("loss"), "formatted"
    )
    whole = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
