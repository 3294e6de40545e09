"""Keywords worth adding to an asset's catalog entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgrid.operators.matching import eligible_assets, tag_assets
from moodgrid.session import checked_broadcast


def catalog_keyword_candidates(posts: DataFrame, catalog: DataFrame, min_posts: int = 20, top: int = 10) -> DataFrame:
    """The keywords most tied to each asset's topics that it doesn't list yet,
    with the post rows that each would add to those it matches today."""
    none = F.array().cast("array<string>")
    words = F.explode(F.array_distinct(F.array_compact(F.coalesce("top_keywords", none)))).alias("keyword")
    slim = posts.select("__time", "topics", "top_keywords")
    matched = tag_assets(slim, catalog, cutoff="none").select("asset", "match_kind", words)
    tied = matched.groupBy("asset", "keyword").agg(
        F.count_if(F.col("match_kind") != "keyword").alias("topic_rows"),
        F.count_if(F.col("match_kind") == "keyword").alias("held_rows")).filter(F.col("topic_rows") >= min_posts)
    listed = eligible_assets(catalog).select("asset", F.explode(F.coalesce("keywords", none)).alias("keyword"))
    tied = tied.join(checked_broadcast(listed), ["asset", "keyword"], "left_anti")
    rows = slim.select(words).groupBy("keyword").agg(F.count("*").alias("rows")).filter(F.col("rows") >= min_posts)
    share = F.col("topic_rows") / F.col("rows")
    best = Window.partitionBy("asset").orderBy(F.desc("share"), F.desc("topic_rows"), "keyword")
    return tied.join(rows, "keyword").withColumn("share", share).withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= top).select("asset", "rank", "keyword", "rows", "topic_rows", "share",
                                     (F.col("rows") - F.col("topic_rows") - F.col("held_rows")).alias("new_rows"))


KEYWORD_CANDIDATES_SQL = """WITH cat AS (
  SELECT asset, list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), k AS (
  SELECT coalesce(topics, []::VARCHAR[]) AS topics, coalesce(top_keywords, []::VARCHAR[]) AS words,
         unnest(list_distinct(list_filter(coalesce(top_keywords, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS keyword FROM posts
), g AS (
  SELECT asset, keyword, count(*) AS rows, count(*) FILTER (WHERE list_has_any(topics, tids)) AS topic_rows,
         count(*) FILTER (WHERE NOT list_has_any(topics, tids) AND NOT list_has_any(words, kws)) AS new_rows
  FROM k, cat WHERE NOT list_contains(kws, keyword) GROUP BY ALL
), r AS (
  SELECT *, topic_rows / rows AS share, row_number() OVER (
    PARTITION BY asset ORDER BY topic_rows / rows DESC, topic_rows DESC, keyword) AS rank
  FROM g WHERE topic_rows >= 20)
SELECT asset, rank::INT AS rank, keyword, rows, topic_rows, share, new_rows FROM r WHERE rank <= 10"""
