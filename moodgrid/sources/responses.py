"""Saved responses of the upstream aggregate queries.

A response body is JSON text `{"data": [records], "columns": [{name, type,
is_dttm}]}`.  Records are bound to raw columns by name, never by position, so
a response listing its columns in another order still loads correctly.
Failed and malformed responses, and records missing a raw column, go to a
quarantine with the reason.
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.config import EMOTIONS
from moodgrid.functions.time import parse_utc_text

# Raw columns every record must carry, in output order.
RAW_RECORD_COLUMNS = (["__time", "volume", "domain", "source_type", "sentiment"]
                      + [f"sum_emotion_{e}" for e in EMOTIONS])

_BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("columns", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("is_dttm", T.BooleanType()),
    ]))),
])


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Responses with `_body`, the parsed envelope (NULL when the body is not
    an object with `data` and `columns` arrays)."""
    body = F.from_json(F.col("body"), _BODY_SCHEMA, {"mode": "PERMISSIVE"})
    ok = body.isNotNull() & body["data"].isNotNull() & body["columns"].isNotNull()
    return responses.withColumn("_body", F.when(ok, body))


def _typed(rec) -> list:
    out = []
    for c in RAW_RECORD_COLUMNS:
        v = rec[c]
        if c == "__time":
            out.append(parse_utc_text(v).alias(c))
        elif c == "volume":
            out.append(v.try_cast("bigint").alias(c))
        elif c in ("domain", "source_type"):
            out.append(v.alias(c))
        else:
            out.append(v.try_cast("double").alias(c))
    return out


def load_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed raw rows, quarantine).

    Rows: one per record of a successful response, with response_id and
    asset from the response row.  Quarantine: (response_id, asset, reason)
    with reason 'failed_status', 'malformed_body' or 'missing_column'.
    """
    p = parsed_bodies(responses)
    failed = p.filter(F.col("status") != 200).select(
        "response_id", "asset", F.lit("failed_status").alias("reason"))
    malformed = p.filter((F.col("status") == 200) & F.col("_body").isNull()).select(
        "response_id", "asset", F.lit("malformed_body").alias("reason"))
    recs = p.filter((F.col("status") == 200) & F.col("_body").isNotNull()).select(
        "response_id", "asset", F.explode("_body.data").alias("rec"))
    complete = reduce(lambda a, b: a & b,
                      [F.map_contains_key("rec", F.lit(c)) for c in RAW_RECORD_COLUMNS])
    recs = recs.withColumn("_complete", F.coalesce(complete, F.lit(False)))
    missing = recs.filter(~F.col("_complete")).select(
        "response_id", "asset", F.lit("missing_column").alias("reason"))
    rows = recs.filter(F.col("_complete")).select(
        "response_id", "asset", *_typed(F.col("rec")))
    return rows, failed.unionByName(malformed).unionByName(missing)


@F.pandas_udf(T.BooleanType())
def _is_json(texts: pd.Series) -> pd.Series:
    """Whether each text is valid JSON; NULL stays NULL.  The built-in parsers
    refuse very large texts and repeated keys, and accept text after the end.
    Nesting beyond Python's recursion limit counts as invalid."""
    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def valid(text: str | None) -> bool | None:
        if text is None:
            return None
        try:
            json.loads(text, parse_constant=refuse, parse_int=len, parse_float=len)
        except (ValueError, RecursionError):
            return False
        return True

    return texts.map(valid).astype(object)


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per asset: responses, failed ones (non-200 status or a body that is
    not valid JSON), empty ones, records returned and the last success."""
    responses = responses.withColumn("_valid", F.coalesce(_is_json("body"), F.lit(False)))
    valid = F.col("_valid")
    ok = F.col("status") == 200
    data_len = F.json_array_length(F.get_json_object("body", "$.data"))
    g = responses.groupBy("asset").agg(
        F.count("*").alias("responses"),
        F.count_if(~ok | ~valid).alias("failed"),
        F.count_if(ok & valid & (data_len == 0)).alias("empty"),
        F.sum(F.when(ok & valid, F.coalesce(data_len, F.lit(0))).otherwise(0)).alias("records"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success"))
    return g.select("asset", *[F.col(c).cast("long") for c in ("responses", "failed", "empty", "records")],
                    "last_success")


# --- DuckDB statements of what the loaders return -------------------------------------

def _field_sql(c: str) -> str:
    if c == "__time":
        return "CAST(rec->>'__time' AS TIMESTAMP) AS __time"
    if c == "volume":
        return "TRY_CAST(rec->>'volume' AS BIGINT) AS volume"
    if c in ("domain", "source_type"):
        return f"rec->>'{c}' AS {c}"
    return f"TRY_CAST(rec->>'{c}' AS DOUBLE) AS {c}"


LOAD_RESPONSES_SQL = f"""WITH ok AS (
  SELECT response_id, asset, body FROM fetch_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
    AND json_type(body, '$.columns') = 'ARRAY'
), r AS (
  SELECT response_id, asset, unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS rec FROM ok
)
SELECT response_id, asset, {", ".join(_field_sql(c) for c in RAW_RECORD_COLUMNS)}
FROM r WHERE {" AND ".join(f"json_exists(rec, '$.{c}')" for c in RAW_RECORD_COLUMNS)}"""

FETCH_AUDIT_SQL = """SELECT asset, count(*) AS responses,
  count(*) FILTER (WHERE status <> 200 OR NOT json_valid(body)) AS failed,
  count(*) FILTER (WHERE status = 200 AND json_valid(body)
                   AND json_array_length(json_extract(body, '$.data')) = 0) AS empty,
  CAST(coalesce(sum(json_array_length(json_extract(body, '$.data')))
       FILTER (WHERE status = 200 AND json_valid(body)), 0) AS BIGINT) AS records,
  max(fetched_at) FILTER (WHERE status = 200) AS last_success
FROM fetch_responses GROUP BY asset"""
