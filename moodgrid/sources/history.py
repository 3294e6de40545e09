"""One raw table from everything that was fetched earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.config import RAW_KEYS, raw_columns
from moodgrid.functions.scores import valid_score

VALUES = [c for c in raw_columns() if c not in RAW_KEYS]


def consolidate(response_rows: DataFrame, responses: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Raw rows with each group once, and where it came from in `source`.

    A group in saved responses comes from the latest fetched one, the greatest
    response_id on ties; any other group comes from the stored aggregates.  If
    that source holds the group several times, the greatest volume wins, then
    the greatest score in column order, nulls lowest.  A row's values stay
    together, and NaN reads as null.
    """
    fetched = response_rows.join(responses.select("response_id", "fetched_at"), "response_id").withColumn("source", F.lit("response"))
    stored = stored_rows.withColumn("source", F.lit("stored"))
    both = fetched.unionByName(stored, allowMissingColumns=True)
    clean = [F.col(c) if c == "volume" else valid_score(c).alias(c) for c in VALUES]
    # "response" sorts below "stored", so the order of preference is a flag.
    row = F.struct((F.col("source") == "response").alias("first"), "fetched_at", "response_id", *clean)
    best = both.groupBy(*RAW_KEYS).agg(F.max(row).alias("row"))
    values = {c: F.col(f"row.{c}") for c in VALUES}
    return best.select(*[values.get(c, F.col(c)).alias(c) for c in raw_columns()],
                       F.when(F.col("row.first"), "response").otherwise("stored").alias("source"))


def consolidated_sql(response_rows: str, stored_rows: str) -> str:
    """DuckDB statement of the same, over statements of both inputs."""
    values = ", ".join(VALUES)
    clean = ", ".join("volume" if c == "volume" else f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in VALUES)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in VALUES)
    return f"""WITH u AS (
  SELECT asset, __time, domain, source_type, {clean}, 'response' AS source, fetched_at, response_id
  FROM ({response_rows}) JOIN (SELECT response_id, fetched_at FROM fetch_responses) USING (response_id)
  UNION ALL SELECT asset, __time, domain, source_type, {clean}, 'stored', NULL, NULL FROM ({stored_rows})
), r AS (SELECT *, row_number() OVER (PARTITION BY asset, __time, domain, source_type
  ORDER BY source, fetched_at DESC NULLS LAST, response_id DESC NULLS LAST, {order}) AS i FROM u)
SELECT asset, __time, volume, domain, source_type, {values.removeprefix("volume, ")}, source FROM r WHERE i = 1"""
