"""Point-in-time index membership.

The change log lists additions and removals; the current constituent list
says who is in the index today. Replaying the log per ticker gives validity
intervals ``[start_date, end_date)``, NULL meaning unbounded on that side. The
log is incomplete, so some intervals carry a note saying why they are
uncertain.

The replay needs no per-row Python: the state after an event is simply
whether it was an add. An add that follows an add changes nothing and is
dropped; after that, ``lag`` tells each removal where its interval began and
``lead IS NULL`` marks a ticker's last event. Windows are per ticker, and a
ticker has only as many events as the change log gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.symbols import clean_ticker, plain_name
from tickwise.operators.calendar import day_index, session_index

# Notes on uncertain intervals, as the replay writes them.
NOTE_PRE_LOG = "member before the change log begins"
NOTE_RENAME = (
    "added, never removed, yet not in the current list — likely a ticker rename; "
    "end date unknown"
)
NOTE_READDED = (
    "in the current list but the last logged event is a removal — re-addition not "
    "logged; start date unknown"
)


def latest_pull(df: DataFrame) -> DataFrame:
    """Rows of the greatest pull id, across providers; all columns unchanged.

    The greatest id is a one-row aggregate, so broadcasting it is always safe;
    on a dataset partitioned by pull id the semi-join prunes the other pulls.
    """
    newest = df.agg(F.max("pull_id").alias("pull_id"))
    return df.join(F.broadcast(newest), "pull_id", "left_semi").select(*df.columns)


def current_tickers(constituents: DataFrame) -> DataFrame:
    """Distinct cleaned, non-NULL tickers of the latest constituent snapshot."""
    snap = latest_pull(constituents)
    return snap.select(clean_ticker("ticker").alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()


def change_events(changes: DataFrame) -> DataFrame:
    """(ticker, date, kind): one event per non-blank side of each change row."""
    sides = changes.select(
        "date",
        F.explode(
            F.array(
                F.struct(clean_ticker("removed_ticker").alias("ticker"), F.lit("remove").alias("kind")),
                F.struct(clean_ticker("added_ticker").alias("ticker"), F.lit("add").alias("kind")),
            )
        ).alias("e"),
    )
    return sides.select("e.ticker", "date", "e.kind").filter(F.col("ticker").isNotNull())


def replay_membership(events: DataFrame, current: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Membership intervals from events (ticker, date, kind) and the current
    ticker list (ticker). ``groups`` replays several logs at once (one per
    universe pull, say); each group has its own events and current list."""
    keys = [*groups, "ticker"]
    order = Window.partitionBy(*keys).orderBy(
        "date", F.when(F.col("kind") == "remove", 0).otherwise(1)
    )
    # Repeated events are counted first (a map-side aggregate), so a ticker's
    # replay works on its distinct (date, kind) events however often a change
    # row was repeated. A repeated add changes nothing; each extra copy of a
    # removal is a removal while not a member.
    distinct_events = events.groupBy(*keys, "date", "kind").agg(F.count(F.lit(1)).alias("_copies"))
    effective = (
        distinct_events.withColumn("_prev", F.lag("kind").over(order))
        .filter(~((F.col("kind") == "add") & F.coalesce(F.col("_prev") == "add", F.lit(False))))
        .drop("_prev")
    )
    marked = (
        effective.withColumn("_prev_kind", F.lag("kind").over(order))
        .withColumn("_prev_date", F.lag("date").over(order))
        .withColumn("_is_last", F.lead("kind").over(order).isNull())
    )
    cur = current.select(*keys).distinct().withColumn("_current", F.lit(True))
    # one pass: every event row (and every current ticker without events,
    # through the full outer join) yields the intervals it closes or opens
    both = marked.join(cur, keys, "full_outer")
    is_current = F.coalesce(F.col("_current"), F.lit(False))
    no_date = F.lit(None).cast("date")
    no_note = F.lit(None).cast("string")

    def interval(start, end, note):
        return F.struct(start.alias("start_date"), end.alias("end_date"), note.alias("note"))

    removal = F.when(
        F.col("kind") == "remove",
        interval(
            F.when(F.col("_prev_kind") == "add", F.col("_prev_date")),
            F.col("date"),
            F.when(F.col("_prev_kind") == "add", no_note).otherwise(F.lit(NOTE_PRE_LOG)),
        ),
    )
    open_end = F.when(
        F.col("_is_last") & (F.col("kind") == "add"),
        interval(F.col("date"), no_date, F.when(is_current, no_note).otherwise(F.lit(NOTE_RENAME))),
    )
    readded = F.when(
        F.col("_is_last") & (F.col("kind") == "remove") & is_current,
        interval(no_date, no_date, F.lit(NOTE_READDED)),
    )
    untouched = F.when(F.col("kind").isNull(), interval(no_date, no_date, no_note))
    extra_removals = F.array_repeat(
        interval(no_date, F.col("date"), F.lit(NOTE_PRE_LOG)),
        F.when(F.col("kind") == "remove", F.col("_copies") - 1).otherwise(0).cast("int"),
    )
    candidates = F.concat(F.array(removal, open_end, readded, untouched), extra_removals)
    out = both.select(*keys, F.explode(candidates).alias("iv"))
    return out.filter(F.col("iv").isNotNull()).select(*keys, "iv.start_date", "iv.end_date", "iv.note")


def build_membership(changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Intervals from the latest change log and the latest constituent list."""
    events = change_events(latest_pull(changes))
    return replay_membership(events, current_tickers(constituents))


def covers(date_col: F.Column) -> F.Column:
    """The interval test: start NULL or <= date, and end NULL or > date."""
    return (F.col("start_date").isNull() | (F.col("start_date") <= date_col)) & (
        F.col("end_date").isNull() | (F.col("end_date") > date_col)
    )


def members_on(intervals: DataFrame, on: str) -> DataFrame:
    """Distinct tickers that are members on date ``on``."""
    d = F.lit(on).cast("date")
    return intervals.filter(covers(d)).select("ticker").distinct()


def active_since(intervals: DataFrame, since: str) -> DataFrame:
    """Distinct tickers with an interval still open after ``since``."""
    d = F.lit(since).cast("date")
    return (
        intervals.filter(F.col("end_date").isNull() | (F.col("end_date") > d))
        .select("ticker")
        .distinct()
    )


def member_rows(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Rows of ``bars`` (ticker, date, ...) whose ticker is a member that day;
    each row kept once even when intervals overlap (a semi-join)."""
    iv = intervals.select(
        F.col("ticker").alias("_t"), F.col("start_date"), F.col("end_date")
    )
    return bars.join(iv, (F.col("ticker") == F.col("_t")) & covers(F.col("date")), "left_semi")


def session_spans(
    intervals: DataFrame, sessions: DataFrame, date_from: str, date_to: str
) -> DataFrame:
    """(ticker, first, last, uncertain): the first and last member session of
    each interval within [date_from, date_to], as session numbers; intervals
    without one drop out."""
    cal = session_index(sessions)
    days = F.broadcast(day_index(sessions))
    lo_d, hi_d = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    bounds = cal.agg(
        F.min(F.when(F.col("session_date") >= lo_d, F.col("sid"))).alias("_lo"),
        F.max(F.when(F.col("session_date") <= hi_d, F.col("sid"))).alias("_hi"),
        F.min("session_date").alias("_first_day"),
        F.max("session_date").alias("_last_day"),
        F.max("sid").alias("_max_sid"),
    )
    iv = (
        intervals.join(F.broadcast(bounds), how="cross")
        .join(
            days.select(F.col("day").alias("_sd"), F.col("next_sid").alias("_s_next")),
            F.col("_sd") == F.col("start_date"),
            "left",
        )
        .join(
            days.select(F.col("day").alias("_ed"), F.col("next_sid").alias("_e_next")),
            F.col("_ed") == F.col("end_date"),
            "left",
        )
    )
    first = (
        F.when(F.col("start_date").isNull(), F.col("_lo"))
        .when(F.col("start_date") < F.col("_first_day"), F.lit(1))
        .otherwise(F.coalesce("_s_next", F.col("_max_sid") + 1))  # starts after the calendar's end
    )
    last = (
        F.when(F.col("end_date").isNull(), F.col("_hi"))
        .when(F.col("end_date") > F.col("_last_day"), F.col("_max_sid"))
        .when(F.col("end_date") <= F.col("_first_day"), F.lit(0))
        .otherwise(F.col("_e_next") - 1)
    )
    return iv.select(
        "ticker",
        F.greatest(first, F.col("_lo")).alias("first"),
        F.least(last, F.col("_hi")).alias("last"),
        F.col("note").isNotNull().alias("uncertain"),
    ).filter(F.col("first") <= F.col("last"))


def disjoint_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """(keys, first, last): the same sessions per key as in ``spans``, each in one
    span only. A span gives up the sessions that those starting before it reach."""
    # at most one span per key and session to start on, however often a change was logged
    longest = spans.groupBy(*keys, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.col("first"), F.max("last").over(earlier) + 1)
    return longest.select(*keys, start.alias("first"), "last").filter(F.col("first") <= F.col("last"))


def universe_daily_counts(
    intervals: DataFrame, sessions: DataFrame, date_from: str, date_to: str
) -> DataFrame:
    """Members and uncertain members on every session in [date_from, date_to].

    Counts who joins and who leaves on each session and adds that up along the
    calendar, so the work grows with the intervals, not with the member-days.
    """
    lo_d, hi_d = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    counts = ("members", "uncertain")
    counted_in = F.array_compact(F.array(F.lit("members"), F.when(F.col("uncertain"), F.lit("uncertain"))))
    spans = session_spans(intervals, sessions, date_from, date_to).withColumn("count", F.explode(counted_in))
    joins_and_leaves = F.array(
        F.struct(F.col("first").alias("sid"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("sid"), F.lit(-1).alias("change")),
    )
    changes = (
        disjoint_spans(spans, "ticker", "count")
        .select("count", F.inline(joins_and_leaves))
        .groupBy("sid")
        .agg(*(F.sum(F.when(F.col("count") == c, F.col("change"))).alias(c) for c in counts))
    )
    # one row per session: bounded by the calendar
    so_far = Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = session_index(sessions).join(changes, "sid", "left").select(
        F.col("session_date").alias("date"), *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in counts)
    )
    return daily.filter((F.col("date") >= lo_d) & (F.col("date") <= hi_d))


def universe_summary(changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Three rows describing the latest universe pull."""
    return snapshot_summary(latest_pull(constituents), latest_pull(changes), build_membership(changes, constituents))


def snapshot_summary(constituents: DataFrame, changes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Row counts of one snapshot's three tables, with the dates of the change
    log and the number of tickers and uncertain intervals."""
    no_date, no_text = F.lit(None).cast("date"), F.lit(None).cast("string")
    count = F.count(F.lit(1)).alias("rows")
    message = F.format_string("%d tickers, %d uncertain intervals", F.count_distinct("ticker"), F.count("note"))
    parts = (
        ("index_constituents", constituents, no_date, no_date, no_text),
        ("index_changes", changes, F.min("date"), F.max("date"), no_text),
        ("index_membership", intervals, no_date, no_date, message),
    )
    rows = [
        table.agg(count, first.alias("first_date"), last.alias("last_date"), text.alias("message")).select(
            F.lit(name).alias("dataset"), "rows", "first_date", "last_date", "message"
        )
        for name, table, first, last, text in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def membership_changes_by_year(changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """Per calendar year of the latest change log: logged additions and
    removals, intervals that start and end, and uncertain intervals among
    them (an interval counts in the year of its start, or of its end when it
    has no start)."""
    events = change_events(latest_pull(changes)).groupBy(F.year("date").alias("year")).agg(
        F.count_if(F.col("kind") == "add").alias("additions"),
        F.count_if(F.col("kind") == "remove").alias("removals"),
    )
    iv = build_membership(changes, constituents)
    starts = iv.filter(F.col("start_date").isNotNull()).groupBy(F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("intervals_started")
    )
    ends = iv.filter(F.col("end_date").isNotNull()).groupBy(F.year("end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("intervals_ended")
    )
    uncertain = (
        iv.filter(F.col("note").isNotNull() & F.coalesce("start_date", "end_date").isNotNull())
        .groupBy(F.year(F.coalesce("start_date", "end_date")).alias("year"))
        .agg(F.count(F.lit(1)).alias("uncertain_intervals"))
    )
    years = (
        events.select("year")
        .unionByName(starts.select("year"))
        .unionByName(ends.select("year"))
        .unionByName(uncertain.select("year"))
        .distinct()
    )
    out = years.join(events, "year", "left").join(starts, "year", "left").join(ends, "year", "left").join(
        uncertain, "year", "left"
    )
    return out.select(
        F.col("year").cast("int"),
        *(
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("additions", "removals", "intervals_started", "intervals_ended", "uncertain_intervals")
        ),
    )


def sector_history(constituents: DataFrame) -> DataFrame:
    """``ticker, gics_sector, gics_sub_industry, start_date, end_date``: the stretches
    of successive snapshots that list a ticker with the same classification.

    ``end_date`` is the first snapshot after the stretch, NULL while it lasts. A
    snapshot without the ticker ends it. Each ``snapshot_date`` counts with its
    greatest pull; a ticker listed twice takes its least sector.
    """
    # one row per snapshot: bounded by time, not by the number of constituents
    dates = Window.orderBy("snapshot_date")
    snapshots = constituents.groupBy("snapshot_date").agg(F.max("pull_id").alias("pull_id")).select(
        "snapshot_date", "pull_id", F.row_number().over(dates).alias("number"), F.lead("snapshot_date").over(dates).alias("next_date")
    )
    listed = (
        constituents.where(F.col("ticker").isNotNull())
        .join(F.broadcast(snapshots), ["snapshot_date", "pull_id"])
        .groupBy("ticker", "number", "snapshot_date", "next_date")
        .agg(F.min(F.struct("gics_sector", "gics_sub_industry")).alias("held"))
    )
    # while nothing changes, snapshot and row numbers grow alike
    rows = Window.partitionBy("ticker", "held").orderBy("number")
    stretches = listed.withColumn("stretch", F.col("number") - F.row_number().over(rows))
    return stretches.groupBy("ticker", "held", "stretch").agg(
        F.min("snapshot_date").alias("start_date"), F.max_by("next_date", "number").alias("end_date")
    ).select("ticker", "held.gics_sector", "held.gics_sub_industry", "start_date", "end_date")


def resolve_renames(changes: DataFrame, constituents: DataFrame, prices: DataFrame) -> DataFrame:
    """``ticker, start_date, candidates, new_ticker, last_bar`` of every member that
    probably changed its symbol.

    A current constituent is a candidate if it ever shared a company number with
    the old ticker, or bears the company name under which that was added.
    ``new_ticker`` is only given where there is one candidate.
    """
    intervals = build_membership(changes, constituents)
    suspects = intervals.where(F.col("note") == NOTE_RENAME).select("ticker", "start_date")
    numbers = constituents.where(F.trim("cik") != "").select(
        clean_ticker("ticker").alias("ticker"), F.lit("cik").alias("kind"), F.col("cik").alias("value")
    )
    added = latest_pull(changes).select(clean_ticker("added_ticker").alias("ticker"), plain_name("added_security").alias("value"))
    listed = latest_pull(constituents).select(clean_ticker("ticker").alias("ticker"), plain_name("security").alias("value"))
    old, new = (
        numbers.unionByName(names.withColumn("kind", F.lit("name"))).distinct() for names in (added, listed)
    )
    candidates = new.join(current_tickers(constituents), "ticker", "left_semi").withColumnRenamed("ticker", "candidate")
    found = (
        old.join(suspects, "ticker", "left_semi")
        .join(candidates, ["kind", "value"])
        .groupBy("ticker")
        .agg(F.count_distinct("candidate").alias("candidates"), F.min("candidate").alias("candidate"))
    )
    last = prices.join(suspects, "ticker", "left_semi").groupBy("ticker").agg(F.max("date").alias("last_bar"))
    return suspects.join(found, "ticker", "left").join(last, "ticker", "left").select(
        "ticker",
        "start_date",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("new_ticker"),
        "last_bar",
    )
