"""Small hand-built inputs for operators whose edge cases matter."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodgrid.config import EMOTIONS
from moodgrid.functions.time import parse_utc_text, time_floor, week_start
from moodgrid.operators import stats
from moodgrid.operators.matching import tag_assets, with_matched_assets


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.normal(0, 5000, 500)]
    rows += [("b", 7.0)] + [("c", float(x)) for x in [1, 1, 1, 2, -3]]
    rows += [("d", float(x)) for x in rng.integers(0, 4, 300)]  # many ties
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.q for r in stats.exact_quantile(df, ["g"], "v", 0.99).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g] == pytest.approx(np.quantile(vals, 0.99), rel=1e-12, abs=1e-12)


def test_text_times_read_as_utc(spark):
    cases = [("2024-01-03 10:15:00", dt.datetime(2024, 1, 3, 10, 15)),
             ("2024-01-11T02:00:00.000Z", dt.datetime(2024, 1, 11, 2, 0)),
             ("2023-10-08T01:30:00+01:00", dt.datetime(2023, 10, 8, 0, 30)),
             ("2023-10-08T01:30:00-02:30", dt.datetime(2023, 10, 8, 4, 0)),
             ("2024-02-30 10:00:00", None), ("n/a", None), ("", None), ("01/12/2023 10:15", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.t for r in df.select(parse_utc_text("s").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 14, 59, 999999),),
                                (dt.datetime(2024, 1, 1, 0, 15),)], "t timestamp_ntz")
    got = [r.b for r in df.select(time_floor("t", "15 minutes").alias("b")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 15)]
    wk = df.select(week_start("t").alias("w")).first().w
    assert wk == dt.date(2024, 1, 1)  # a Monday


def _posts(spark, rows):
    schema = ("post_id long, __time timestamp_ntz, topics array<string>, top_keywords array<string>")
    return spark.createDataFrame(rows, schema)


def test_selection_of_keyword_asset(spark):
    """A catalogue entry with topics and keywords; the cut-off applies to both
    branches, matching is literal, and two ids of one asset count once."""
    cat = spark.createDataFrame(
        [("tsla", ["3504", "3369"], ["tesla", "$tsla"], None), ("wif", None, ["wif"], None)],
        "asset string, topic_ids array<string>, keywords array<string>, price_token string")
    # Catalog entries and posts made up for the test.
    cut = dt.datetime(2023, 10, 17)
    after, before = dt.datetime(2023, 11, 1), dt.datetime(2023, 10, 1)
    posts = _posts(spark, [
        (1, cut, ["3504"], []),
        (2, after, ["3504", "3369"], ["tesla"]),
        (3, before, ["3504"], []),
        (4, before, [], ["tesla"]),
        (5, after, None, ["tesla"]),
        (6, after, [], ["Tesla", "tesla cars"]),
        (7, after, ["3504", None], None),
        (8, after, [], ["wif"]),
    ])
    got = {r.post_id: (r.match_kind, r.n_topic_hits) for r in tag_assets(posts, cat).collect()}
    assert got == {1: ("topic", 1), 2: ("both", 2), 5: ("keyword", 0), 7: ("topic", 1)}
    old_keyword = {r.post_id for r in tag_assets(posts, cat, cutoff="topics").collect()}
    assert old_keyword == {1, 2, 4, 5, 7}
    inline = {r.post_id: r.assets for r in with_matched_assets(posts, cat).collect()}
    assert {k for k, v in inline.items() if v} == {1, 2, 5, 7}


def test_dominant_emotion_ties_and_empty_rows(spark):
    from moodgrid.functions.scores import dominant_emotion
    zero = {e: 0.0 for e in EMOTIONS}
    tie = dict(zero, anger=0.5, fear=0.5)
    rows = [tuple(r[e] for e in EMOTIONS) for r in (tie, zero)] + [tuple([None] * len(EMOTIONS))]
    df = spark.createDataFrame(rows, ", ".join(f"emotion_{e} double" for e in EMOTIONS))
    assert [r.d for r in df.select(dominant_emotion().alias("d")).collect()] == ["anger", None, None]


def test_volume_spikes_against_brute_force(spark):
    from moodgrid.operators.analytics import volume_spikes
    rng = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1)
    counts = rng.poisson(2, 900)
    counts[500] = 40
    counts[800] = 25
    rows = [("a", start + dt.timedelta(minutes=15 * i, seconds=s)) for i, c in enumerate(counts)
            for s in range(int(c))]
    m = spark.createDataFrame(rows, "asset string, __time timestamp_ntz").withColumn(
        "sentiment", F.lit(0.0))
    got = {r["__time"]: r["z"] for r in volume_spikes(m).collect()}
    v = counts.astype(float)
    expect = {}
    first, last = np.nonzero(v)[0][0], np.nonzero(v)[0][-1]
    for i in range(first, last + 1):
        if i - first < 96:
            continue
        base = v[max(first, i - 672):i]
        sd = base.std(ddof=1)
        if sd > 0 and (v[i] - base.mean()) / sd > 3:
            expect[start + dt.timedelta(minutes=15 * i)] = (v[i] - base.mean()) / sd
    assert set(got) == set(expect)
    for k in got:
        assert got[k] == pytest.approx(expect[k], rel=1e-9)
