"""Raw aggregates: matched posts grouped by asset, time bucket, domain and
source type.

One hash aggregation computes every metric of a group; Spark runs it as a
partial aggregate before the shuffle and a final one after it, so only one
partial row per group and task crosses the network.  The group key contains
the time bucket, so even an asset holding a third of all posts spreads over
many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.config import DEFAULT_PERIOD, EMOTIONS, raw_columns
from moodgrid.functions.scores import valid_score
from moodgrid.functions.time import time_floor
from moodgrid.operators.matching import tag_assets

_POST_METRIC_COLUMNS = ["sentiment"] + [f"emotion_{e}" for e in EMOTIONS]


def raw_aggregate(tagged: DataFrame, period: str = DEFAULT_PERIOD,
                  with_means: bool = False, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Group matched post rows into raw buckets.

    volume = matching rows; sentiment = mean of non-NULL, non-NaN sentiment;
    sum_emotion_{e} = sum of the emotion's non-NULL scores; with `with_means`
    also avg_emotion_{e}, placed before its sum.  NULL domain or source type
    forms its own group.
    """
    aggs = [F.count(F.lit(1)).alias("volume"),
            F.avg(valid_score("sentiment")).alias("sentiment")]
    for e in EMOTIONS:
        if with_means:
            aggs.append(F.avg(f"emotion_{e}").alias(f"avg_emotion_{e}"))
        aggs.append(F.sum(f"emotion_{e}").alias(f"sum_emotion_{e}"))
    grouped = tagged.groupBy(
        "asset", time_floor("__time", period).alias("__time"), "domain", "source_type", *extra_keys
    ).agg(*aggs)
    return grouped.select(*raw_columns(with_means), *extra_keys)


def raw_buckets(posts: DataFrame, catalog: DataFrame, period: str = DEFAULT_PERIOD,
                with_means: bool = False, cutoff: str = "all") -> DataFrame:
    """Posts and catalog to the raw table for every eligible asset, from one
    scan of the posts.  Only the columns the aggregate needs are read."""
    needed = ["__time", "domain", "source_type", "topics", "top_keywords"] + _POST_METRIC_COLUMNS
    slim = posts.select(*needed)
    return raw_aggregate(tag_assets(slim, catalog, cutoff=cutoff), period, with_means)


def restrict_catalog(catalog: DataFrame, asset: str | None = None,
                     topic_id: str | None = None) -> DataFrame:
    """Narrow the catalog to one asset, or to one topic id: its owner then
    matches by that id alone, without its other ids and keywords."""
    if asset is not None:
        catalog = catalog.filter(F.col("asset") == asset)
    if topic_id is not None:
        catalog = (catalog.filter(F.array_contains(F.col("topic_ids"), topic_id))
                   .withColumn("topic_ids", F.array(F.lit(topic_id)))
                   .withColumn("keywords", F.lit(None).cast("array<string>")))
    return catalog


def _emotion_sql(with_means: bool) -> str:
    parts = []
    for e in EMOTIONS:
        if with_means:
            parts.append(f"avg(emotion_{e}) AS avg_emotion_{e}")
        parts.append(f"sum(emotion_{e}) AS sum_emotion_{e}")
    return ",\n  ".join(parts)


def _raw_sql(with_means: bool, bucket_expr: str) -> str:
    return f"""
WITH cat AS (
  SELECT asset,
         list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), m AS (
  SELECT c.asset, p.*
  FROM posts p, cat c
  WHERE p.__time >= TIMESTAMP '2023-10-17 00:00:00'
    AND (len(list_intersect(coalesce(p.topics, []::VARCHAR[]), c.tids)) > 0
         OR len(list_intersect(coalesce(p.top_keywords, []::VARCHAR[]), c.kws)) > 0)
)
SELECT asset, {bucket_expr} AS __time, CAST(count(*) AS BIGINT) AS volume, domain, source_type,
  avg(CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END) AS sentiment,
  {_emotion_sql(with_means)}
FROM m
GROUP BY ALL
"""


# Raw 15-minute groups of every eligible asset, as DuckDB SQL over the tables.
RAW_BUCKETS_SQL = _raw_sql(False, "time_bucket(INTERVAL 15 MINUTE, __time)")
RAW_BUCKETS_WITH_MEANS_SQL = _raw_sql(True, "time_bucket(INTERVAL 15 MINUTE, __time)")
RAW_BUCKETS_HOURLY_SQL = _raw_sql(False, "time_bucket(INTERVAL 1 HOUR, __time)")
