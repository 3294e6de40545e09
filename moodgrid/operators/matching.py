"""Matching posts to catalogued assets.

A post row matches an asset when one of its topic ids is among the asset's
topic ids, or one of its keywords is among the asset's keywords.  Elements
compare as whole strings, case and blanks counting.  A row that matches an
asset through several ids or keywords counts once for that asset; a row that
matches several assets counts once for each.

All assets are matched in one pass over the posts: each post's distinct topic
ids and keywords are exploded and equi-joined to the catalog's elements.  The
catalog side is small and broadcast after a size check; beyond the limit the
join becomes a shuffle join on the element, which adaptive execution splits
when one topic dominates.  A candidate (row, asset) pair is kept only for one
canonical element — the smallest matching topic id, or the smallest matching
keyword when no topic matches — so every pair appears once without needing a
row identity or a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.config import HISTORY_START
from moodgrid.session import checked_broadcast

# How the history cut-off applies.
#  "all":    the cut-off applies to topic and keyword matches.
#  "topics": only topic matches obey it; keyword matches of any age count, as
#            the unparenthesised condition of the original fetch query did.
#  "none":   no cut-off.
CUTOFF_MODES = ("all", "topics", "none")


def _empty():
    return F.array().cast("array<string>")


def _nonnull(col: str) -> Column:
    return F.array_compact(F.coalesce(F.col(col), _empty()))


def eligible_assets(catalog: DataFrame) -> DataFrame:
    """Assets that can be fetched: those with at least one topic id."""
    return catalog.filter(F.size(_nonnull("topic_ids")) > 0)


def catalog_elements(catalog: DataFrame) -> DataFrame:
    """One row per (kind, element, asset): 't' for a topic id, 'k' for a
    keyword, with the asset's whole id and keyword lists alongside."""
    cat = eligible_assets(catalog).select(
        "asset",
        F.array_distinct(_nonnull("topic_ids")).alias("_asset_topics"),
        F.array_distinct(_nonnull("keywords")).alias("_asset_keywords"),
    )
    topics = cat.select(
        F.lit("t").alias("_kind"), F.explode("_asset_topics").alias("_element"),
        "asset", "_asset_topics", "_asset_keywords")
    keywords = cat.select(
        F.lit("k").alias("_kind"), F.explode("_asset_keywords").alias("_element"),
        "asset", "_asset_topics", "_asset_keywords")
    return topics.unionByName(keywords)


def since_filter(df: DataFrame, since: str | None = HISTORY_START, col: str = "__time") -> DataFrame:
    """Inclusive lower time bound; None keeps everything."""
    if since is None:
        return df
    return df.filter(F.col(col) >= F.lit(since).cast("timestamp_ntz"))


def tag_assets(posts: DataFrame, catalog: DataFrame, cutoff: str = "all",
               since: str | None = HISTORY_START) -> DataFrame:
    """One row per (post row, matched asset), with the post's columns plus
    `asset`, `match_kind` ('topic', 'keyword' or 'both') and `n_topic_hits`
    (distinct topic ids of the post that the asset owns).

    Repeated post rows give repeated output rows.
    """
    if cutoff not in CUTOFF_MODES:
        raise ValueError(f"cutoff must be one of {CUTOFF_MODES}")
    if cutoff == "none":
        since = None
    src = since_filter(posts, since) if cutoff == "all" else posts
    post_cols = src.columns

    # Distinct topic ids followed by distinct keywords; the position tells
    # which list an element came from.
    topics = F.array_distinct(_nonnull("topics"))
    elems = F.concat(topics, F.array_distinct(_nonnull("top_keywords")))
    exploded = src.select("*", F.size(topics).alias("_nt"), F.posexplode(elems).alias("_pos", "_element"))
    exploded = exploded.select(
        *post_cols, F.when(F.col("_pos") < F.col("_nt"), "t").otherwise("k").alias("_kind"), "_element")

    cat = checked_broadcast(catalog_elements(catalog))
    joined = exploded.join(cat, ["_kind", "_element"], "inner")

    topic_common = F.array_intersect(_nonnull("topics"), F.col("_asset_topics"))
    kw_common = F.array_intersect(_nonnull("top_keywords"), F.col("_asset_keywords"))
    topic_hit = F.size(topic_common) > 0
    kw_hit = F.size(kw_common) > 0
    if cutoff == "topics" and since is not None:
        topic_hit = topic_hit & (F.col("__time") >= F.lit(since).cast("timestamp_ntz"))
    canonical = F.when(
        topic_hit, (F.col("_kind") == "t") & (F.col("_element") == F.array_min(topic_common))
    ).otherwise(kw_hit & (F.col("_kind") == "k") & (F.col("_element") == F.array_min(kw_common)))

    kind = (F.when(topic_hit & kw_hit, "both").when(topic_hit, "topic").otherwise("keyword"))
    return joined.filter(canonical).select(
        *post_cols,
        "asset",
        kind.alias("match_kind"),
        F.size(topic_common).cast("int").alias("n_topic_hits"),
    )


def matched_posts(posts: DataFrame, catalog: DataFrame, columns: list[str] | None = None,
                  cutoff: str = "all") -> DataFrame:
    """Post rows matched to assets under the standard rules (cut-off on both
    branches), narrowed to `columns` plus `asset` before the join so that only
    the needed columns are read and carried."""
    if columns is not None:
        needed = set(columns) | {"__time", "topics", "top_keywords"}
        posts = posts.select(*[c for c in posts.columns if c in needed])
    tagged = tag_assets(posts, catalog, cutoff=cutoff)
    keep = (columns or [c for c in posts.columns])
    return tagged.select("asset", *[c for c in keep if c != "asset"])


TAG_ASSET_POSTS_SQL = """
WITH cat AS (
  SELECT asset,
         list_distinct(list_filter(topic_ids, lambda x: x IS NOT NULL)) AS tids,
         list_distinct(list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), m AS (
  SELECT p.post_id, p.ingested_at, p.__time, c.asset,
         len(list_intersect(list_distinct(list_filter(coalesce(p.topics, []::VARCHAR[]), lambda x: x IS NOT NULL)), c.tids)) AS nt,
         len(list_intersect(list_filter(coalesce(p.top_keywords, []::VARCHAR[]), lambda x: x IS NOT NULL), c.kws)) AS nk
  FROM posts p, cat c
  WHERE p.__time >= TIMESTAMP '2023-10-17 00:00:00'
)
SELECT post_id, ingested_at, __time, asset,
       CASE WHEN nt > 0 AND nk > 0 THEN 'both' WHEN nt > 0 THEN 'topic' ELSE 'keyword' END AS match_kind,
       CAST(nt AS INTEGER) AS n_topic_hits
FROM m WHERE nt > 0 OR nk > 0
"""


def tag_asset_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (post row, asset) match with how it matched."""
    slim = posts.select("post_id", "ingested_at", "__time", "topics", "top_keywords")
    return tag_assets(slim, catalog).select(
        "post_id", "ingested_at", "__time", "asset", "match_kind", "n_topic_hits")


# Largest number of catalog elements inlined into a per-row lookup expression.
INLINE_ELEMENT_LIMIT = 20_000


def catalog_lookup(catalog: DataFrame) -> dict[str, dict[str, list[str]]] | None:
    """{'t': topic id -> assets, 'k': keyword -> assets} for catalogs of at
    most INLINE_ELEMENT_LIMIT elements; None for larger ones."""
    rows = (catalog_elements(catalog).select("_kind", "_element", "asset")
            .limit(INLINE_ELEMENT_LIMIT + 1).collect())
    if len(rows) > INLINE_ELEMENT_LIMIT:
        return None
    out: dict[str, dict[str, list[str]]] = {"t": {}, "k": {}}
    for r in rows:
        out[r["_kind"]].setdefault(r["_element"], []).append(r["asset"])
    return out


def _lookup_map(entries: dict[str, list[str]]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,array<string>>")
    args = []
    for k in sorted(entries):
        args += [F.lit(k), F.array(*[F.lit(a) for a in sorted(set(entries[k]))])]
    return F.create_map(*args)


def assets_of_row(lookup: dict[str, dict[str, list[str]]]) -> Column:
    """Sorted distinct assets a post row matches, evaluated on the row itself
    (no join, no shuffle); apply the time cut-off separately."""
    tmap, kmap = _lookup_map(lookup["t"]), _lookup_map(lookup["k"])
    none = F.array().cast("array<string>")
    hits = F.concat(
        F.flatten(F.transform(_nonnull("topics"), lambda x: F.coalesce(F.try_element_at(tmap, x), none))),
        F.flatten(F.transform(_nonnull("top_keywords"),
                              lambda x: F.coalesce(F.try_element_at(kmap, x), none))))
    return F.array_sort(F.array_distinct(hits))


def with_matched_assets(posts: DataFrame, catalog: DataFrame, cutoff: str = "all",
                        since: str | None = HISTORY_START) -> DataFrame:
    """Posts with `assets`: the sorted assets each row matches (empty when
    none).  Small catalogs are looked up inline on each row; large ones are
    matched with the element join and regrouped by a row id."""
    lookup = catalog_lookup(catalog)
    in_time = (F.lit(True) if cutoff == "none" or since is None
               else F.col("__time") >= F.lit(since).cast("timestamp_ntz"))
    if lookup is not None:
        return posts.withColumn(
            "assets", F.when(in_time, assets_of_row(lookup)).otherwise(F.array().cast("array<string>")))
    # Large catalogs: one lineage from the scan, so each row id is generated
    # once.  Every row explodes into its elements plus a marker that matches
    # nothing (so unmatched rows survive), the elements are left-joined to the
    # catalog, and the rows are regrouped by their id.
    keyed = posts.withColumn("_row", F.monotonically_increasing_id())
    topics = F.array_distinct(_nonnull("topics"))
    elems = F.concat(F.array(F.lit(None).cast("string")), topics,
                     F.array_distinct(_nonnull("top_keywords")))
    exploded = keyed.select("*", F.size(topics).alias("_nt"), F.posexplode(elems).alias("_pos", "_element"))
    exploded = exploded.withColumn(
        "_kind", F.when(F.col("_pos") == 0, "-").when(F.col("_pos") <= F.col("_nt"), "t").otherwise("k"))
    cat = catalog_elements(catalog).select("_kind", "_element", "asset")
    joined = exploded.join(cat, ["_kind", "_element"], "left")
    hit = F.when(in_time, F.col("asset"))
    firsts = [F.first(c).alias(c) for c in posts.columns]
    return joined.groupBy("_row").agg(*firsts, F.array_sort(F.collect_set(hit)).alias("assets")).drop("_row")


# DuckDB statement of the matched (post row, asset) pairs: cut-off on both
# branches, whole-string matching, assets without topic ids skipped.  Used as
# the opening CTEs of the DuckDB statements of the reports built on matches.
MATCHED_POSTS_SQL_CTE = """
cat AS (
  SELECT asset, price_token,
         list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), p AS (
  SELECT row_number() OVER () AS rid, * FROM posts
), m AS (
  SELECT c.asset, p.*
  FROM p, cat c
  WHERE p.__time >= TIMESTAMP '2023-10-17 00:00:00'
    AND (len(list_intersect(coalesce(p.topics, []::VARCHAR[]), c.tids)) > 0
         OR len(list_intersect(coalesce(p.top_keywords, []::VARCHAR[]), c.kws)) > 0)
)"""
