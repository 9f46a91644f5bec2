"""Turn archived index pages into landed universe tables, per universe pull.

For each pull id the latest-fetched valid page of each kind is used: a
constituents page whose chosen table has every required column, and a change
page with a two-row Added/Removed table. Pulls lacking either give no tables.
Everything is grouped by pull id, so many pulls are processed in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.membership import replay_membership, snapshot_summary
from tickwise.schemas import INDEX_CHANGES, INDEX_CONSTITUENTS, MEMBERSHIP, UNIVERSE_PAGES
from tickwise.session import checkpoint_dir
from tickwise.sources import pages as P
from tickwise.sources.landing import Landing, scan_dataset, stamp_lineage

PAGES = "documents/index_pages"
CONSTITUENTS, CHANGES, INTERVALS = (f"universe/index_{name}" for name in ("constituents", "changes", "membership"))
PULL_MEMBERSHIP = T.StructType([*INDEX_CHANGES.fields[:4], *MEMBERSHIP.fields])


def _latest_valid(meta: DataFrame, valid: DataFrame) -> DataFrame:
    """(pull_id, page_id): per pull, the valid page fetched last."""
    return (
        meta.join(valid, "page_id", "left_semi")
        .groupBy("pull_id")
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    )


def universe_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Constituents, changes and membership per pull, plus page reports.

    Pages are split into table rows once; the rows are checkpointed to the
    shared folder, so every table below reads them instead of parsing again.
    """
    checkpoint_dir(pages.sparkSession)
    rows = P.table_rows(pages).checkpoint(eager=True)
    meta = pages.select("page_id", "provider", "pull_id", "fetched_at", "kind")
    valid_cons = P.constituent_tables(rows).filter(F.size("missing") == 0).select("page_id").distinct()
    valid_chg = P.change_tables(rows).select("page_id").distinct()
    chosen_cons = _latest_valid(meta.filter(F.col("kind") == "constituents"), valid_cons)
    chosen_chg = _latest_valid(meta.filter(F.col("kind") == "changes"), valid_chg)
    both = chosen_cons.select("pull_id").join(chosen_chg.select("pull_id"), "pull_id", "inner")
    cons_pages = chosen_cons.join(both, "pull_id", "left_semi")
    chg_pages = chosen_chg.join(both, "pull_id", "left_semi")
    constituents = P.constituents_from_rows(rows).join(cons_pages, "page_id", "inner")
    changes = P.changes_from_rows(rows).join(chg_pages, "page_id", "inner")
    events = _events_by_pull(changes)
    current = constituents.filter(F.col("ticker").isNotNull()).select("pull_id", "ticker").distinct()
    membership = replay_membership(events, current, groups=("pull_id",))
    return {
        "constituents": constituents,
        "changes": changes,
        "membership": membership.select("pull_id", "ticker", "start_date", "end_date", "note"),
        "rejected": P.rejected_constituent_pages(pages, rows),
        "change_report": P.change_page_report(pages, rows),
        "pulls": meta.select("provider", "pull_id").distinct(),
        "valid_pages": chosen_cons.select("pull_id", F.lit(True).alias("_cons")).join(
            chosen_chg.select("pull_id", F.lit(True).alias("_chg")), "pull_id", "full"
        ),
    }


def _events_by_pull(changes: DataFrame) -> DataFrame:
    sides = changes.select(
        "pull_id",
        "date",
        F.explode(
            F.array(
                F.struct(F.col("removed_ticker").alias("ticker"), F.lit("remove").alias("kind")),
                F.struct(F.col("added_ticker").alias("ticker"), F.lit("add").alias("kind")),
            )
        ).alias("e"),
    )
    return sides.select("pull_id", "e.ticker", "date", "e.kind").filter(F.col("ticker").isNotNull())


def load_universe(pages: DataFrame, lake_root: str, pulled_at: str) -> DataFrame:
    """Archive the pages, land the three universe tables and the ingest log
    under each pull, and return the membership intervals (pull_id first).

    ``pulled_at`` stamps the landed rows; ``snapshot_date`` is its UTC day. Pulls
    that ``lake_root`` holds already are left as they are, and so are those that
    failed and have no new page since. All tables of a pull appear at once, so that
    a pull whose load broke off is simply loaded again.
    """
    spark = pages.sparkSession
    pull = ["provider", "pull_id"]
    archived = scan_dataset(spark, lake_root, PAGES, UNIVERSE_PAGES).select("page_id")
    landed = scan_dataset(spark, lake_root, CONSTITUENTS, INDEX_CONSTITUENTS).select(*pull).distinct()
    unread = pages.join(archived, "page_id", "left_anti")
    due = unread.select(*pull).distinct().join(landed, pull, "left_anti")
    # one row per universe pull: a handful, never data-sized
    pulls = [tuple(row) for row in due.collect()]
    if pulls:
        _land_universes(pages.join(F.broadcast(due), pull, "left_semi"), unread, pulls, Landing(spark, lake_root), pulled_at)
    intervals = scan_dataset(spark, lake_root, INTERVALS, PULL_MEMBERSHIP)
    asked = intervals.join(pages.select(*pull).distinct(), pull, "left_semi")
    return asked.select("pull_id", "ticker", "start_date", "end_date", "note")


def _land_universes(
    pages: DataFrame, unread: DataFrame, pulls: list[tuple[str, str]], landing: Landing, pulled_at: str
) -> None:
    t = universe_tables(pages)
    page_meta = pages.select("page_id", "provider")

    def stamp(df: DataFrame) -> DataFrame:
        return stamp_lineage(df, pulled_at, snapshot=True)

    landing.write(unread.join(pages.select("page_id"), "page_id", "left_semi"), PAGES)
    # the three tables are small and each is read twice (landing and log):
    # materialise them once in the shared checkpoint folder
    cons = stamp(t["constituents"].join(page_meta, "page_id")).checkpoint(eager=True)
    chg = stamp(t["changes"].join(page_meta, "page_id")).checkpoint(eager=True)
    provider_of = pages.select("pull_id", "provider").distinct()
    mem = stamp(t["membership"].join(provider_of, "pull_id")).checkpoint(eager=True)
    landing.write(cons.drop("page_id"), CONSTITUENTS)
    landing.write(chg.drop("page_id"), CHANGES)
    landing.write(mem, INTERVALS)
    landing.write(stamp_lineage(universe_log(t, cons, chg, mem, pages), pulled_at), "_ingest_log")
    landing.commit(pulls)


def land_newest_universe(
    pages: DataFrame, landing: Landing, provider: str, pull_id: str, pulled_at: str
) -> tuple[DataFrame, DataFrame]:
    """Write the newest universe that has valid pages of both kinds as part of the
    pull ``pull_id``, with those pages. Returns its intervals and its log rows."""
    t = universe_tables(pages)
    newest = t["valid_pages"].where("_cons and _chg").agg(F.max("pull_id")).first()[0]
    if newest is None:
        raise ValueError("no universe pull has both a valid constituents page and a valid change-log page")
    parts = {}
    own = {"provider": F.lit(provider), "pull_id": F.lit(pull_id)}
    landing.write(pages.where(F.col("pull_id") == newest).withColumns(own), PAGES)
    for name, dataset, schema in (
        ("constituents", CONSTITUENTS, INDEX_CONSTITUENTS),
        ("changes", CHANGES, INDEX_CHANGES),
        ("membership", INTERVALS, PULL_MEMBERSHIP),
    ):
        rows = t[name].where(F.col("pull_id") == newest).withColumns(own)
        landing.write(stamp_lineage(rows, pulled_at, snapshot=True).select(*schema.fieldNames()), dataset)
        parts[name] = landing.written(dataset, schema)
    log = snapshot_summary(parts["constituents"], parts["changes"], parts["membership"])
    return parts["membership"], log.withColumns({"ticker": F.lit(None).cast("string"), "status": F.lit("ok")})


def universe_log(t: dict[str, DataFrame], cons: DataFrame, chg: DataFrame, mem: DataFrame, pages: DataFrame) -> DataFrame:
    """One log row per pull and dataset: ok with counts, or error with the reason.

    A pull lands only with a valid page of each kind, so the reason names every
    kind that it lacks, for all three datasets alike.
    """
    pulls = t["pulls"].join(t["valid_pages"], "pull_id", "left")
    cons_n = cons.groupBy("pull_id").agg(F.count(F.lit(1)).alias("rows"))
    chg_n = chg.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    mem_n = mem.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("_tickers"), F.count("note").alias("_uncertain")
    )
    rejected = (
        t["rejected"].join(pages.select("page_id", "pull_id"), "page_id")
        .groupBy("pull_id")
        .agg(F.concat_ws("; ", F.collect_list(F.concat(F.col("page_id"), F.lit(" lacks "), F.concat_ws(",", "missing")))).alias("_why"))
    )
    dropped = (
        t["change_report"].join(pages.select("page_id", "pull_id"), "page_id")
        .groupBy("pull_id").agg(F.sum("dropped_rows").alias("_dropped"))
    )

    reason = F.concat_ws(
        "; ",
        F.when(F.col("_cons").isNull(), F.concat_ws(": ", F.lit("no valid constituents page"), F.col("_why"))),
        F.when(F.col("_chg").isNull(), F.lit("no valid change-log page")),
    )
    landed = F.col("_cons").isNotNull() & F.col("_chg").isNotNull()
    no_date = F.lit(None).cast("date")

    def rows(dataset: str, counts: DataFrame, message: F.Column, first: F.Column = no_date, last: F.Column = no_date) -> DataFrame:
        j = pulls.join(counts, "pull_id", "left").join(rejected, "pull_id", "left").join(dropped, "pull_id", "left")
        return j.select(
            "provider",
            "pull_id",
            F.lit(dataset).alias("dataset"),
            F.lit(None).cast("string").alias("ticker"),
            F.when(landed, "ok").otherwise("error").alias("status"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            first.alias("first_date"),
            last.alias("last_date"),
            F.when(landed, message).otherwise(reason).alias("message"),
        )

    bad_dates = F.when(F.col("_dropped") > 0, F.format_string("%d rows dropped for bad dates", F.col("_dropped").cast("long")))
    intervals = F.format_string(
        "%d tickers, %d uncertain intervals", F.coalesce("_tickers", F.lit(0)), F.coalesce("_uncertain", F.lit(0))
    )
    return (
        rows("index_constituents", cons_n, F.lit(None).cast("string"))
        .unionByName(rows("index_changes", chg_n, bad_dates, F.col("first_date"), F.col("last_date")))
        .unionByName(rows("index_membership", mem_n, intervals))
    )
