"""Streams over small made-up tables."""

from datetime import datetime, timedelta

from moodgrid.session import new_run_dir
from moodgrid.streaming import candles, dedupe

T0 = datetime(2024, 1, 1)
SCHEMA = "post_id long, __time timestamp_ntz, ingested_at timestamp_ntz"


def _at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_posts_are_emitted_once_at_first_arrival(spark):
    root = new_run_dir(spark, "test_dedupe")

    def deliver(rows):
        """Posts as (id, minute published, minute arrived); a new run of the stream takes them in."""
        spark.createDataFrame([(i, _at(t), _at(a)) for i, t, a in rows], SCHEMA).write.mode("append").parquet(f"{root}/in")
        query = dedupe.run_dedupe_stream(spark.readStream.schema(SCHEMA).parquet(f"{root}/in"), f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
        return query

    query = deliver([(1, 5, 9), (1, 7, 8), (1, 6, 8), (2, 1, 3)])
    # State is kept by built-in operators: no call of Python for every post.
    assert "Python" not in query._jsq.explainInternal(False) and "Pandas" not in query._jsq.explainInternal(False)
    deliver([(1, 0, 0), (2, 1, 20), (3, 4, 30), (3, 4, 30)])
    deliver([(3, 0, 1), (4, 2, 40)])
    rows = dedupe.read_first_arrivals(spark, f"{root}/out").collect()
    assert sorted(map(tuple, rows)) == [(1, _at(6), _at(8)), (2, _at(1), _at(3)), (3, _at(4), _at(30)), (4, _at(2), _at(40))]


def test_ticks_are_cleaned_once_for_new_and_removed_candles(spark):
    root = new_run_dir(spark, "test_candles")
    ticks = [(_at(m), "Coin", 2.0 + m) for m in (1, 2, 20)]  # made-up prices
    spark.createDataFrame(ticks, "__time timestamp_ntz, token string, value double").write.parquet(f"{root}/in")
    seen = []

    class Store:
        def upsert(self, rows, keys, deleted):
            seen.append((rows.count(), deleted.count(), deleted._jdf.queryExecution().toString()))

    stream = spark.readStream.schema("__time timestamp_ntz, token string, value double").parquet(f"{root}/in")
    candles.run_candle_stream(stream, f"{root}/history", Store(), f"{root}/checkpoint").awaitTermination()
    (new, gone, plan), = seen
    assert (new, gone) == (2, 8)  # ten buckets lie within an hour of a tick
    assert "percentile" not in plan and "_band" not in plan
