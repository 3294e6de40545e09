"""Price outcomes, lead and lag of channels, keyword suggestions and the
consolidated history: against SQL, and on a few rows worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from moodgrid.config import EMOTION_COLUMNS, EMOTIONS
from moodgrid.operators import analytics, leadlag, outcomes, suggestions
from moodgrid.plans import studies
from moodgrid.sources import history, responses, stored

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = [
    (studies.returns_after_volume_spikes, outcomes.returns_after_spikes_sql(analytics.VOLUME_SPIKES_SQL)),
    (studies.point_in_time_training_set, outcomes.TRAINING_SET_SQL),
    (studies.sentiment_portfolio_returns, outcomes.PORTFOLIO_SQL),
    (studies.source_hit_rates, outcomes.SOURCE_HIT_RATES_SQL),
    (studies.channel_lead_lag, leadlag.CHANNEL_LEAD_LAG_SQL),
    (studies.catalog_keyword_candidates, suggestions.KEYWORD_CANDIDATES_SQL),
    (studies.consolidate_fetched_history, history.consolidated_sql(responses.LOAD_RESPONSES_SQL, stored.PARSED_STORED_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_study_matches_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), duck(folder, sql))


def at(hour, minute=0, second=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute, second)


@pytest.fixture
def ticks(spark):
    rows = [(at(10), 1.0), (at(10), 2.0), (at(10, 20), 4.0), (at(12, 5), 8.0)]
    return spark.createDataFrame([("coin", *r) for r in rows], "token string, __time timestamp_ntz, value double")


def test_prices_on_a_grid(ticks):
    got = {r["__time"]: r.price for r in outcomes.grid_prices(ticks).collect()}
    assert got == {at(10) + dt.timedelta(minutes=15 * i): 2.0 if i < 2 else 4.0 for i in range(9)}
    ratios = {r["__time"]: r.ratio for r in outcomes.grid_returns(outcomes.grid_prices(ticks), 1).collect()}
    assert ratios == {at(10): 2.0, at(10, 15): 2.0, at(10, 30): 1.0, at(10, 45): 1.0, at(11): 1.0}


def test_prices_at_any_time(spark, ticks):
    want = {at(9, 59): None, at(10): 2.0, at(10, 19, 59): 2.0, at(10, 20): 4.0, at(11, 50): 4.0, at(12, 6): 8.0}
    rows = spark.createDataFrame([("coin", t, "kept") for t in want], "token string, t timestamp_ntz, value string")
    rows = rows.withColumnRenamed("value", "note")
    got = outcomes.prices_at(rows, ticks, outcomes.grid_prices(ticks), "t", "p").collect()
    assert {r.t: r.p for r in got} == want and {r.note for r in got} == {"kept"}


def test_training_set_sees_only_what_had_arrived(spark, ticks):
    catalog = spark.createDataFrame([("A", "coin"), ("B", None)], "asset string, price_token string")
    nothing = [None] * (len(EMOTIONS) - 1)
    rows = [("A", at(9, 59), at(10), 1.0, 0.5, *nothing), ("A", at(10, 15), at(10, 40), -0.5, None, *nothing),
            ("A", at(10, 1), at(23), 1.0, None, *nothing), ("B", at(10), at(10), 1.0, None, *nothing),
            ("A", at(10, 2), at(10, 2), math.nan, None, *nothing)]
    m = spark.createDataFrame(rows, "asset string, __time timestamp_ntz, ingested_at timestamp_ntz, sentiment double, "
                              + ", ".join(f"{c} double" for c in EMOTION_COLUMNS))
    got = {r["__time"]: (r.volume, r.sentiment, r.avg_emotion_excitement, r.return_1h)
           for r in outcomes.training_set(m, catalog, ticks, hours=1).collect()}
    assert got == {at(10): (1, 1.0, 0.5, math.log(2)), at(10, 15): (2, 1.0, 0.5, math.log(2)), at(10, 30): (2, 1.0, 0.5, 0.0),
                   at(10, 45): (3, 0.25, 0.5, 0.0), at(11): (2, -0.5, None, 0.0)}


def test_keyword_candidates_by_hand(spark):
    catalog = spark.createDataFrame([("A", ["1"], ["own"]), ("B", None, ["x"])], "asset string, topic_ids array<string>, keywords array<string>")
    posts = [(["1"], ["new", "new", "own"]), (["1"], ["new", None]), (None, ["own", "new"]), ([], ["new"]), (["2"], ["new", "New"]), (["1"], None)]
    df = spark.createDataFrame([(at(1), *p) for p in posts], "__time timestamp_ntz, topics array<string>, top_keywords array<string>")
    assert [tuple(r) for r in suggestions.catalog_keyword_candidates(df, catalog, min_posts=1).collect()] == [("A", 1, "new", 5, 2, 0.4, 2)]
