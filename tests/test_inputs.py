"""Hand-built ticks and saved responses (all made up for the test)."""

import datetime as dt
import json
import random
import statistics

from pyspark.sql import functions as F

from moodgrid.config import EMOTIONS
from moodgrid.sources.responses import fetch_audit, load_responses

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _record(**over):
    rec = {"__time": "2024-01-01T10:15:00", "volume": 2, "domain": "a.example", "source_type": "news",
           "sentiment": 0.5}
    rec.update({f"sum_emotion_{e}": 0.25 for e in EMOTIONS})
    rec.update(over)
    return rec


def test_responses_bind_by_name_and_quarantine(spark):
    cols = [{"name": n, "type": "STRING", "is_dttm": False} for n in _record()]
    reordered = {"columns": list(reversed(cols)), "data": [_record(volume=3, sentiment=None)]}
    missing = {"columns": cols, "data": [{k: v for k, v in _record().items() if k != "domain"}]}
    rows = [(1, "qrk", T0, 200, json.dumps(reordered)),
            (2, "qrk", T0, 200, json.dumps({"data": [], "columns": []})),
            (3, "qrk", T0, 502, json.dumps({"message": "upstream error"})),
            (4, "qrk", T0, 200, "not json"),
            (5, "qrk", T0, 200, json.dumps(missing))]
    df = spark.createDataFrame(rows, "response_id long, asset string, fetched_at timestamp_ntz, "
                                     "status int, body string")
    good, bad = load_responses(df)
    out = good.collect()
    assert len(out) == 1 and out[0].volume == 3 and out[0].sentiment is None
    assert out[0]["__time"] == dt.datetime(2024, 1, 1, 10, 15)
    assert sorted((r.response_id, r.reason) for r in bad.collect()) == [
        (3, "failed_status"), (4, "malformed_body"), (5, "missing_column")]


def test_audit_accepts_large_bodies_and_repeated_keys(spark):
    bodies = ['{"data": [1, 2], "data2": 1, "data2": 2}', '{"data": []', "", None, '{"data": [NaN]}', '{"data": []} x']
    df = spark.createDataFrame([("a", T0, 200, b) for b in bodies],
                               "asset string, fetched_at timestamp_ntz, status int, body string")
    row = fetch_audit(df).first()
    assert (row.responses, row.failed, row.empty, row.records) == (6, 5, 0, 2)
    large = spark.range(2_000_000, 2_000_001).select(
        F.lit("a").alias("asset"), F.lit(T0).cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"),
        F.concat(F.lit('{"data": ['), F.expr("repeat('\"0123456789\", ', int(id))"), F.lit("1]}")).alias("body"))
    row = fetch_audit(large).first()
    assert (row.failed, row.records) == (0, 2_000_001)


def test_stored_quarantine_keeps_whole_rows(spark):
    from moodgrid.sources.stored import parse_stored
    rows = [("a", "2024-01-01 00:15:00", 3, "x.com", "news", 0.5),
            ("a", "not a time", 4, "y.com", "social", 0.25),
            ("b", "2024-01-01 00:16:00", 5, None, "news", None),
            ("b", "2024-01-01 00:30:00", 0, "z.com", None, 0.1)]
    table = spark.createDataFrame(
        rows, "asset string, __time string, volume long, domain string, source_type string, sentiment double")
    good, bad = parse_stored(table)
    assert [r["volume"] for r in good.collect()] == [3]
    assert bad.columns == [*table.columns, "reason"]
    assert {tuple(r) for r in bad.collect()} == {
        (*rows[1], "bad_time"), (*rows[2], "off_grid"), (*rows[3], "bad_volume")}
