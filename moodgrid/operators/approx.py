"""Distinct counts, quantiles and frequent items at scale.

Where the answer must be exact below some size, or where the number of
distinct values is naturally small, the count is exact: Spark plans a
distinct count as a two-level aggregation that de-duplicates map-side.  Where
the distinct values grow with the data (post ids), a HyperLogLog++ sketch
with a fixed memory per group is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.operators.analytics import bucket_counts, normalised_keywords
from moodgrid.operators.matching import MATCHED_POSTS_SQL_CTE

# Relative standard deviation of the post-id sketch: about 64k registers
# (48 KB) per day, so a 2% error is four standard deviations.
POST_ID_RSD = 0.005


def distinct_domains_daily(m: DataFrame) -> DataFrame:
    """Per asset and day: distinct non-NULL domains among matched rows, and
    the exact row count.  Domains per asset-day are few, so the count is
    exact (an estimate with no error)."""
    return m.groupBy("asset", F.to_date("__time").alias("day")).agg(
        F.count_distinct("domain").cast("long").alias("domains"),
        F.count("*").cast("long").alias("exact_rows"))


def distinct_posts_daily(posts: DataFrame, rsd: float = POST_ID_RSD) -> DataFrame:
    """Per day: estimated distinct post ids (HyperLogLog++) and exact rows."""
    return posts.groupBy(F.to_date("__time").alias("day")).agg(
        F.approx_count_distinct("post_id", rsd).cast("long").alias("posts"),
        F.count("*").cast("long").alias("rows"))


def bucket_volume_quantiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset: non-empty 15-minute buckets, and the 50th, 90th and 99th
    percentile of their matched rows from a quantile sketch whose rank error
    is at most 1/accuracy of the buckets."""
    b = bucket_counts(m).select("asset", "posts")
    g = b.groupBy("asset").agg(
        F.count("*").cast("long").alias("buckets"),
        F.percentile_approx("posts", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("asset", "buckets", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def heavy_hitters(posts: DataFrame, support: float = 0.001) -> DataFrame:
    """Keywords (lower-cased, trimmed; once per row) whose count exceeds
    `support` of all keyword occurrences, with their counts.

    Counted exactly with a map-side combined aggregation, so counts never
    over- or under-estimate and the output holds exactly the keywords above
    the support.  The total is one number, summed from the rows without a
    shuffle."""
    occurrences = normalised_keywords(posts)
    total = occurrences.agg(F.count("*")).first()[0] or 0
    counts = occurrences.groupBy("keyword").agg(F.count("*").alias("count"))
    return counts.filter(F.col("count") > F.lit(support * total)).select(
        "keyword", F.col("count").cast("long"))


# --- DuckDB statements of the exact answers --------------------------------------------

_M = MATCHED_POSTS_SQL_CTE

DISTINCT_DOMAINS_SQL = f"""WITH {_M}
SELECT asset, CAST(__time AS DATE) AS day, count(DISTINCT domain) AS domains, count(*) AS exact_rows
FROM m GROUP BY ALL"""

HEAVY_HITTERS_SQL = """WITH k AS (
  SELECT unnest(list_distinct(list_transform(list_filter(coalesce(top_keywords, []::VARCHAR[]),
         lambda x: x IS NOT NULL), lambda x: lower(trim(x))))) AS keyword FROM posts
), c AS (SELECT keyword, count(*) AS count FROM k GROUP BY 1)
SELECT keyword, count FROM c WHERE count > 0.001 * (SELECT sum(count) FROM c)"""
