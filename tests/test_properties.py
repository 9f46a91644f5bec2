"""Property tests: laws that must hold for any input, checked on generated
rows (each example is one small Spark job)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions.symbols import clean_ticker
from tickwise.operators.dedup import dedup_latest_bars
from tickwise.schemas import PRICE_PULLS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

def _respelled(col):
    """The same raw value in lower case with white space around it."""
    return F.concat(F.lit("  "), F.lower(F.col(col)), F.lit("\t "))


spelling = st.text(alphabet=st.sampled_from(list("abcXYZ.-[]1 \t 　")), max_size=12)


@SETTINGS
@given(st.lists(spelling, min_size=1, max_size=30))
def test_ticker_cleaning_laws(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    rows = df.select(
        clean_ticker("raw").alias("once"),
        clean_ticker(clean_ticker("raw")).alias("twice"),
        clean_ticker(_respelled("raw")).alias("respelled"),
    ).collect()
    for r in rows:
        assert r.once == r.twice
        assert r.once == r.respelled
        assert r.once is None or (r.once == r.once.strip() and r.once == r.once.upper() and r.once != "")


bar = st.tuples(
    st.sampled_from(["p1", "p2", "p3"]),
    st.sampled_from(["a", "b"]),
    st.sampled_from(["f1", "f2"]),
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=3),
)


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_dedup_laws(spark, rows, rnd):
    base = dt.datetime(2024, 1, 1)
    data = []
    for pull, prov, f, t, d in rows:
        # copies (same pull, provider, file, key) carry the same values, as landed copies do
        v = float(hash((pull, prov, f, t, d)) % 1000)
        data.append((prov, pull, base, f, t, t, dt.date(2024, 1, 1 + d), v, v, v, v, v, 1))
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = dedup_latest_bars(spark.createDataFrame(data, PRICE_PULLS))
    b = dedup_latest_bars(spark.createDataFrame(shuffled, PRICE_PULLS))
    got_a = sorted(map(tuple, a.collect()))
    assert got_a == sorted(map(tuple, b.collect()))
    assert got_a == sorted(map(tuple, dedup_latest_bars(a).collect()))
    assert len(got_a) == len({(r[4], r[6]) for r in data})
