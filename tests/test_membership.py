"""Membership replay on hand-built change logs, including every branch of
the replay (re-adds, double removals, same-day swaps, renames)."""

import datetime as dt

import pytest

from tickwise.functions.symbols import clean_ticker
from tickwise.operators import membership as M

D = dt.date


def _order(row):
    return tuple((v is not None, v if v is not None else "") if not isinstance(v, D) else (True, v.isoformat()) for v in row)


def _sorted(rows):
    return sorted(rows, key=_order)


def _replay(spark, events, current):
    ev = spark.createDataFrame(events, "ticker string, date date, kind string")
    cur = spark.createDataFrame([(t,) for t in current], "ticker string")
    rows = M.replay_membership(ev, cur).collect()
    return _sorted((r.ticker, r.start_date, r.end_date, r.note) for r in rows)


def _changes(spark, rows):
    return spark.createDataFrame(
        [("p", "1", None, None, d, a, None, r, None, None) for d, a, r in rows],
        "provider string, pull_id string, pulled_at timestamp, snapshot_date date, date date, "
        "added_ticker string, added_security string, removed_ticker string, removed_security string, reason string",
    )


def _constituents(spark, tickers):
    return spark.createDataFrame(
        [("p", "1", None, None, t, "S", "Sector", "Sub", "HQ", None, "1", "1900") for t in tickers],
        "provider string, pull_id string, pulled_at timestamp, snapshot_date date, ticker string, security string, "
        "gics_sector string, gics_sub_industry string, headquarters string, date_added string, cik string, founded string",
    )


@pytest.fixture()
def basic(spark):
    """KITE replaced FERN, which came back for a while; MOSS was never logged,
    and REED joins only after the calendar's end."""
    log = [(D(2020, 5, 4), "KITE", "FERN"), (D(2020, 11, 2), "FERN", None), (D(2021, 2, 1), None, "FERN"), (D(2031, 1, 1), "REED", None)]
    return M.build_membership(_changes(spark, log), _constituents(spark, ["KITE", "MOSS", "REED"]))


def test_members_follow_the_log_day_by_day(basic):
    on = lambda day: "".join(sorted(r.ticker[0] for r in M.members_on(basic, day).collect()))
    days = ["2020-05-03", "2020-05-04", "2020-11-01", "2020-11-02", "2021-01-31", "2021-02-01", "2031-01-01"]
    assert [on(day) for day in days] == ["FM", "KM", "KM", "FKM", "FKM", "KM", "KMR"]
    since = lambda day: "".join(sorted(r.ticker[0] for r in M.active_since(basic, day).collect()))
    assert [since("2021-01-31"), since("2021-02-01")] == ["FKMR", "KMR"]


def test_later_joiners_are_not_counted_yet(spark, basic):
    days = [(D(2021, 3, 1) + dt.timedelta(days=i), "X", False) for i in range(4)]
    sessions = spark.createDataFrame(days, "session_date date, exchange string, early_close boolean")
    counts = M.universe_daily_counts(basic, sessions, "0001-01-01", "9999-12-31").collect()
    assert [r.members for r in counts] == [2] * 4


def test_unlisted_joiner_is_noted_as_renamed(spark):
    rows = _replay(spark, [("ELM", D(2019, 8, 8), "add")], ["OAK"])
    assert ("ELM", D(2019, 8, 8), None, M.NOTE_RENAME) in rows


def test_replay_ignores_row_order(spark):
    events = [("A", D(2010, 1, 1), "add"), ("A", D(2011, 1, 1), "remove"), ("A", D(2012, 1, 1), "add")]
    assert _replay(spark, events, ["A"]) == _replay(spark, list(reversed(events)), ["A"])


def test_clean_ticker(spark):
    # made-up spellings of one ticker, then spellings of none
    same, none = ["xy.z", "XY.Z[12]", "\tXy.Z ", "XY.Z\u00a0"], ["", "   ", None]
    df = spark.createDataFrame([(x,) for x in same + none], "raw string")
    got = [r.t for r in df.select(clean_ticker("raw").alias("t")).collect()]
    assert got == ["XY.Z"] * len(same) + [None] * len(none)


def test_universe_daily_counts_brute_force(spark, basic):
    sessions = spark.createDataFrame(
        [(D(2019, 12, 30) + dt.timedelta(days=i), "X", False) for i in range(0, 1200, 3)],
        "session_date date, exchange string, early_close boolean",
    )
    got = {r.date: (r.members, r.uncertain) for r in M.universe_daily_counts(basic, sessions, "2020-01-01", "2022-12-31").collect()}
    ivs = basic.collect()
    for day, (members, uncertain) in got.items():
        cover = [iv for iv in ivs if (iv.start_date is None or iv.start_date <= day) and (iv.end_date is None or iv.end_date > day)]
        assert members == len({iv.ticker for iv in cover})
        assert uncertain == len({iv.ticker for iv in cover if iv.note is not None})
    assert len(got) == sum(1 for i in range(0, 1200, 3) if D(2020, 1, 1) <= D(2019, 12, 30) + dt.timedelta(days=i) <= D(2022, 12, 31))


def test_daily_counts_of_overlapping_intervals(spark):
    import random

    rng, first = random.Random(5), D(2020, 1, 1)
    day = lambda low: first + dt.timedelta(rng.randint(low, 45)) if rng.random() < 0.8 else None
    intervals = [(f"T{i % 12}", day(-5), day(0), rng.choice([None, "unsure"])) for i in range(60)]
    calendar = [first + dt.timedelta(i) for i in range(40) if i % 7 < 5]
    sessions = spark.createDataFrame([(d, "X", False) for d in calendar], "session_date date, exchange string, early_close boolean")
    table = spark.createDataFrame(intervals, "ticker string, start_date date, end_date date, note string")
    for since, until in [("0001-01-01", "9999-12-31"), ("2020-01-11", "2020-02-01")]:
        expected = {}
        for d in (d for d in calendar if since <= str(d) <= until):
            cover = [(t, note) for t, start, end, note in intervals if (start is None or start <= d) and (end is None or end > d)]
            expected[d] = (len({t for t, _ in cover}), len({t for t, note in cover if note}))
        got = M.universe_daily_counts(table, sessions, since, until).collect()
        assert {r.date: (r.members, r.uncertain) for r in got} == expected and len(got) == len(expected)


def _is_member(day, events, listed) -> bool:
    """Whether a ticker counts as a member on ``day``: its latest event is an
    addition, or a later removal has no addition right before it, or it is listed
    today although its log doesn't end with an addition."""
    kinds = [kind for _, kind in events]
    unexplained = (d > day and kind == "remove" and before != "add" for (d, kind), before in zip(events, [None, *kinds]))
    latest = [kind for d, kind in events if d <= day][-1:]
    return latest == ["add"] or any(unexplained) or (listed and kinds[-1:] != ["add"])


def test_intervals_cover_exactly_the_member_days(spark):
    import random

    rng, first = random.Random(77), D(2005, 5, 1)
    logs = {f"T{i}": [(first + dt.timedelta(rng.randint(0, 30)), rng.choice(["add", "remove"])) for _ in range(i % 7)] for i in range(250)}
    current = [t for t in logs if rng.random() < 0.5]
    intervals = _replay(spark, [(t, *event) for t, events in logs.items() for event in events], current)
    for ticker, events in logs.items():
        events.sort(key=lambda event: (event[0], event[1] == "add"))
        spans = [(start, end) for t, start, end, _ in intervals if t == ticker]
        for day in (first + dt.timedelta(i) for i in range(-1, 33)):
            covered = any((start is None or start <= day) and (end is None or end > day) for start, end in spans)
            assert covered == _is_member(day, events, ticker in current), (ticker, day, events)
