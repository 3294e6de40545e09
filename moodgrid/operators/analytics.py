"""Reports over matched posts: rankings, daily and weekly mixes, sessions,
rolling windows and spikes.

Inputs are the (post row, asset) pairs of `matching.tag_assets`.  Every report
aggregates before it windows: per-asset windows run over time buckets (whose
number follows the time span), never over raw posts, so an asset holding a
third of all posts does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgrid.config import EMOTIONS, HISTORY_START
from moodgrid.functions.scores import argmax_name, dominant_emotion, valid_score
from moodgrid.functions.time import epoch_micros, time_floor, week_start
from moodgrid.operators.channels import Channel, any_channel, channel_memberships
from moodgrid.operators.matching import MATCHED_POSTS_SQL_CTE, eligible_assets, tag_assets
from moodgrid.operators.timeseries import bucket_grid

_EMPTY = "array<string>"


def matched(posts: DataFrame, catalog: DataFrame, columns: list[str],
            cutoff: str = "all", row_id: bool = False) -> DataFrame:
    """(asset, columns...) for every matched post row, reading only the
    columns asked for.  With `row_id`, `_row` identifies the stored row so
    that rows matching several assets can be counted once."""
    need = list(dict.fromkeys([*columns, "__time", "topics", "top_keywords"]))
    slim = posts.select(*need)
    if row_id:
        slim = slim.withColumn("_row", F.monotonically_increasing_id())
        columns = [*columns, "_row"]
    return tag_assets(slim, catalog, cutoff=cutoff).select("asset", *columns)


def _ranked(counts: DataFrame, part: str, order_cols, n: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order_cols)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


# --- rankings -----------------------------------------------------------------

def top_domains(m: DataFrame, n: int = 10) -> DataFrame:
    """The `n` domains with most matched rows per asset (NULL domain left
    out); ties by domain in byte order."""
    counts = (m.filter(F.col("domain").isNotNull()).groupBy("asset", "domain")
              .agg(F.count("*").alias("posts")))
    return _ranked(counts, "asset", [F.col("posts").desc(), F.col("domain")], n).select(
        "asset", "rank", "domain", "posts")


def top_keywords(m: DataFrame, n: int = 20) -> DataFrame:
    """The `n` keywords (exact text) on most matched rows per asset."""
    kw = m.select("asset", F.explode(F.array_distinct(
        F.filter(F.coalesce("top_keywords", F.array().cast(_EMPTY)), lambda x: x.isNotNull())
    )).alias("keyword"))
    counts = kw.groupBy("asset", "keyword").agg(F.count("*").alias("posts"))
    return _ranked(counts, "asset", [F.col("posts").desc(), F.col("keyword")], n).select(
        "asset", "rank", "keyword", "posts")


def normalised_keywords(posts: DataFrame) -> DataFrame:
    """(__time, keyword) per row and distinct lower-cased, trimmed keyword."""
    kws = F.array_distinct(F.transform(
        F.filter(F.coalesce("top_keywords", F.array().cast(_EMPTY)), lambda x: x.isNotNull()),
        lambda x: F.lower(F.trim(x))))
    return posts.select("__time", F.explode(kws).alias("keyword"))


def rising_keywords(posts: DataFrame, n: int = 10, min_posts: int = 20) -> DataFrame:
    """Per week, the `n` keywords whose row count grew most over the previous
    week, among keywords with at least `min_posts` rows that week."""
    kw = normalised_keywords(posts).select(week_start("__time").alias("week_start"), "keyword")
    weekly = kw.groupBy("week_start", "keyword").agg(F.count("*").alias("posts"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "keyword",
                         F.col("posts").alias("prev_posts"))
    first_week = posts.agg(F.min(week_start("__time"))).first()[0]
    cand = (weekly.filter((F.col("posts") >= min_posts) & (F.col("week_start") > F.lit(first_week)))
            .join(prev, ["week_start", "keyword"], "left")
            .select("week_start", "keyword", "posts",
                    F.coalesce("prev_posts", F.lit(0)).cast("long").alias("prev_posts")))
    cand = cand.withColumn("growth", F.col("posts") - F.col("prev_posts"))
    return _ranked(cand, "week_start", [F.col("growth").desc(), F.col("keyword")], n).select(
        "week_start", "rank", "keyword", F.col("posts").cast("long"), "prev_posts",
        F.col("growth").cast("long"))


# --- daily and weekly mixes -----------------------------------------------------

def daily_summary(m: DataFrame) -> DataFrame:
    """Per asset and day: rows, mean sentiment, news share, and the emotion
    with the largest summed score."""
    sums = [F.sum(f"emotion_{e}").alias(f"_e{i}") for i, e in enumerate(EMOTIONS)]
    g = m.groupBy("asset", F.to_date("__time").alias("day")).agg(
        F.count("*").alias("posts"), F.avg(valid_score("sentiment")).alias("sentiment"),
        F.count_if(F.col("source_type") == "news").alias("_news"), *sums)
    dom = argmax_name([F.col(f"_e{i}") for i in range(len(EMOTIONS))], list(EMOTIONS))
    return g.select("asset", "day", F.col("posts").cast("long"), "sentiment",
                    (F.col("_news") / F.col("posts")).alias("news_share"),
                    dom.alias("dominant_emotion"))


def dominant_emotion_counts(m: DataFrame) -> DataFrame:
    """Per asset, day and emotion: rows whose strongest emotion it is, and
    their share of the asset's matched rows that day."""
    rows = m.select("asset", F.to_date("__time").alias("day"), dominant_emotion().alias("emotion"))
    g = rows.groupBy("asset", "day", "emotion").agg(F.count("*").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("asset", "day"))
    return (g.withColumn("share", F.col("posts") / total).filter(F.col("emotion").isNotNull())
            .select("asset", "day", "emotion", F.col("posts").cast("long"), "share"))


def emotion_profile_by_channel(m: DataFrame, channels: list[Channel]) -> DataFrame:
    """Mean of each emotion per asset and channel (plus 'all'), long form."""
    ch = F.concat(channel_memberships(channels), F.array(F.lit("all")))
    rows = m.select("asset", F.explode(ch).alias("channel"),
                    *[valid_score(f"emotion_{e}").alias(e) for e in EMOTIONS])
    g = rows.groupBy("asset", "channel").agg(
        F.count("*").alias("rows"), *[F.avg(e).alias(e) for e in EMOTIONS])
    entries = F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias("mean_score"))
                        for e in EMOTIONS])
    return g.select("asset", "channel", F.col("rows").cast("long"), F.explode(entries).alias("x")) \
        .select("asset", "channel", "x.emotion", "rows", "x.mean_score")


def channel_share_daily(m: DataFrame, channels: list[Channel]) -> DataFrame:
    """Per asset, day and channel (and 'none'): matched rows and their share
    of the asset's rows that day; a row in two channels counts in both."""
    preds = [(c.name, c.predicate()) for c in channels] + [("none", ~any_channel(channels))]
    g = m.groupBy("asset", F.to_date("__time").alias("day")).agg(
        F.count("*").alias("_all"), *[F.count_if(p).alias(f"_c{i}") for i, (_, p) in enumerate(preds)])
    entries = F.array(*[F.struct(F.lit(n).alias("channel"), F.col(f"_c{i}").cast("long").alias("posts"))
                        for i, (n, _) in enumerate(preds)])
    return g.select("asset", "day", "_all", F.explode(entries).alias("x")).select(
        "asset", "day", "x.channel", "x.posts", (F.col("x.posts") / F.col("_all")).alias("share"))


def news_social_divergence(m: DataFrame) -> DataFrame:
    """Per asset and day with both news and social rows scored: the two mean
    sentiments and their gap."""
    s = valid_score("sentiment")
    is_news = (F.col("source_type") == "news") & s.isNotNull()
    is_social = (F.col("source_type") == "social") & s.isNotNull()
    g = m.groupBy("asset", F.to_date("__time").alias("day")).agg(
        F.count_if(is_news).alias("news_posts"), F.count_if(is_social).alias("social_posts"),
        F.avg(F.when(is_news, s)).alias("news_sentiment"),
        F.avg(F.when(is_social, s)).alias("social_sentiment"))
    return g.filter((F.col("news_posts") > 0) & (F.col("social_posts") > 0)).select(
        "asset", "day", F.col("news_posts").cast("long"), F.col("social_posts").cast("long"),
        "news_sentiment", "social_sentiment",
        (F.col("news_sentiment") - F.col("social_sentiment")).alias("gap"))


def source_type_mix_weekly(m: DataFrame) -> DataFrame:
    """Weekly share of each source type (as stored, NULL included) among an
    asset's matched rows."""
    g = m.groupBy("asset", week_start("__time").alias("week_start"), "source_type").agg(
        F.count("*").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("asset", "week_start"))
    return g.select("asset", "week_start", "source_type", F.col("posts").cast("long"),
                    (F.col("posts") / total).alias("share"))


# --- per-asset time series ------------------------------------------------------

def bucket_counts(m: DataFrame, period: str = "15 minutes") -> DataFrame:
    """Matched rows, scored rows and sentiment sum per asset and bucket."""
    s = valid_score("sentiment")
    return m.groupBy("asset", time_floor("__time", period).alias("__time")).agg(
        F.count("*").alias("posts"), F.count(s).alias("_scored"), F.sum(s).alias("_ssum"),
        F.min("__time").alias("_first"), F.max("__time").alias("_last"))


def activity_sessions(m: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of matched rows per asset separated by more than `gap_minutes`.

    Rows are first summarised per bucket of width `gap_minutes`: two rows in
    one bucket are never more than the gap apart, so a session can only break
    between the last row of one non-empty bucket and the first of the next.
    The window that finds the breaks runs over those buckets only.
    """
    b = bucket_counts(m, f"{gap_minutes} minutes")
    w = Window.partitionBy("asset").orderBy("__time")
    gap_us = gap_minutes * 60 * 1_000_000
    prev_last = F.lag("_last").over(w)
    brk = F.when(prev_last.isNull(), 1).when(
        epoch_micros("_first") - epoch_micros(prev_last) > gap_us, 1).otherwise(0)
    sess = b.withColumn("_brk", brk).withColumn(
        "_sid", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = sess.groupBy("asset", "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("posts").alias("posts"), F.sum("_scored").alias("_scored"), F.sum("_ssum").alias("_ssum"))
    return g.select("asset", "session_start", "session_end", F.col("posts").cast("long"),
                    F.try_divide("_ssum", "_scored").alias("sentiment"))


def rolling_sentiment_24h(m: DataFrame) -> DataFrame:
    """Trailing 24-hour matched rows and mean sentiment at every 15-minute
    bucket holding matched rows: the 96 buckets ending with it."""
    b = bucket_counts(m).withColumn("_us", epoch_micros("__time"))
    day_us = 24 * 3600 * 1_000_000
    w = Window.partitionBy("asset").orderBy("_us").rangeBetween(-(day_us - 900_000_000), 0)
    return b.select(
        "asset", "__time", F.sum("posts").over(w).cast("long").alias("posts_24h"),
        F.try_divide(F.sum("_ssum").over(w), F.sum("_scored").over(w)).alias("sentiment_24h"))


def volume_spikes(m: DataFrame, min_history: int = 96, window: int = 672,
                  z_limit: float = 3.0) -> DataFrame:
    """Buckets whose matched rows exceed the trailing week's mean by more
    than `z_limit` sample deviations, on the dense per-asset bucket grid."""
    return bucket_spikes(bucket_counts(m), min_history, window, z_limit)


def bucket_spikes(counts: DataFrame, min_history: int = 96, window: int = 672, z_limit: float = 3.0) -> DataFrame:
    """volume_spikes from counts that bucket_counts made."""
    b = counts.select("asset", "__time", "posts")
    spans = b.groupBy("asset").agg(F.min("__time").alias("lo"), F.max("__time").alias("hi"))
    dense = bucket_grid(spans, "15 minutes").join(b, ["asset", "__time"], "left").select(
        "asset", "__time", F.coalesce("posts", F.lit(0)).cast("long").alias("v"))
    # Trailing sums come from running totals and their lagged copies, which
    # costs O(1) per bucket instead of re-reading a 672-row frame each time.
    w = Window.partitionBy("asset").orderBy("__time")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    d = dense.select("asset", "__time", "v", F.row_number().over(w).alias("_i"),
                     F.sum("v").over(run).alias("_c"), F.sum(F.col("v") * F.col("v")).over(run).alias("_q"))
    s1 = F.lag("_c", 1, 0).over(w) - F.lag("_c", window + 1, 0).over(w)
    s2 = F.lag("_q", 1, 0).over(w) - F.lag("_q", window + 1, 0).over(w)
    k = F.least(F.col("_i") - 1, F.lit(window))
    d = d.select("asset", "__time", "v", "_i", s1.alias("_s1"), s2.alias("_s2"), k.alias("_k"))
    mean = F.col("_s1") / F.col("_k")
    # Squared sums of busy assets exceed a long.
    s1, s2, n = (F.col(c).cast("decimal(19,0)") for c in ("_s1", "_s2", "_k"))
    var = (s2 * n - s1 * s1).cast("double") / F.col("_k") / (F.col("_k") - 1)
    d = d.filter(F.col("_i") > min_history).select(
        "asset", "__time", "v", mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_sd"))
    d = d.filter(F.col("baseline_sd") > 0).withColumn(
        "z", (F.col("v") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return d.filter(F.col("z") > z_limit).select(
        "asset", "__time", F.col("v").alias("volume"), "baseline_mean", "baseline_sd", "z")


def coverage(m: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per eligible asset: matched history, active and grid buckets, and the
    share of empty buckets in between."""
    b = bucket_counts(m)
    g = b.groupBy("asset").agg(
        F.min("_first").alias("first_post"), F.max("_last").alias("last_post"),
        F.sum("posts").alias("posts"), F.count("*").alias("active_buckets"),
        F.min("__time").alias("_lo"), F.max("__time").alias("_hi"))
    grid = ((epoch_micros("_hi") - epoch_micros("_lo")) / F.lit(900_000_000) + 1).cast("long")
    assets = eligible_assets(catalog).select("asset")
    out = assets.join(g, "asset", "left")
    grid_b = F.coalesce(grid, F.lit(0)).cast("long")
    return out.select(
        "asset", "first_post", "last_post",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("active_buckets", F.lit(0)).cast("long").alias("active_buckets"),
        grid_b.alias("grid_buckets"),
        F.when(grid_b > 0, 1 - F.col("active_buckets") / grid_b).alias("empty_share"))


# --- cross-asset -----------------------------------------------------------------

def cooccurrence(rows: DataFrame) -> DataFrame:
    """Unordered pairs of assets matched by the same stored row, from rows
    carrying their sorted matched `assets` (see with_matched_assets)."""
    multi = rows.filter(F.size("assets") > 1)
    pairs = multi.select("__time", F.explode(F.flatten(F.transform(
        F.col("assets"), lambda a, i: F.transform(
            F.slice(F.col("assets"), i + 2, F.size("assets")),
            lambda b: F.struct(a.alias("asset_a"), b.alias("asset_b")))))).alias("p"))
    return pairs.groupBy("p.asset_a", "p.asset_b").agg(
        F.count("*").cast("long").alias("posts"), F.min("__time").alias("first_seen"),
        F.max("__time").alias("last_seen"))


def market_sentiment_index(rows: DataFrame) -> DataFrame:
    """Per hour: matched stored rows counted once, distinct assets, and mean
    sentiment over those rows, from rows carrying their matched `assets`."""
    hit = rows.filter(F.size("assets") > 0).withColumn("_h", time_floor("__time", "1 hour"))
    per_hour = hit.groupBy("_h").agg(F.count("*").cast("long").alias("posts"),
                                     F.avg(valid_score("sentiment")).alias("sentiment"))
    assets = (hit.select("_h", F.explode("assets").alias("asset")).groupBy("_h")
              .agg(F.count_distinct("asset").cast("long").alias("assets")))
    return per_hour.join(assets, "_h").select(F.col("_h").alias("__time"), "posts", "assets",
                                              "sentiment")


def domain_channel_candidates(m: DataFrame, channels: list[Channel], min_posts: int = 100) -> DataFrame:
    """Domains outside every channel carrying at least `min_posts` matched
    rows (one per asset matched)."""
    g = (m.filter(~any_channel(channels) & F.col("domain").isNotNull())
         .groupBy("domain").agg(F.count("*").alias("posts"),
                                F.countDistinct("asset").alias("assets"),
                                F.count_if(F.col("source_type") == "news").alias("_news")))
    return g.filter(F.col("posts") >= min_posts).select(
        "domain", F.col("posts").cast("long"), F.col("assets").cast("long"),
        (F.col("_news") / F.col("posts")).alias("news_share"))


def topic_volume_daily(posts: DataFrame) -> DataFrame:
    """Daily rows and mean sentiment per topic id found on posts."""
    ids = F.array_distinct(F.filter(F.coalesce("topics", F.array().cast(_EMPTY)),
                                    lambda x: x.isNotNull()))
    t = posts.select(F.explode(ids).alias("topic_id"), F.to_date("__time").alias("day"),
                     valid_score("sentiment").alias("s"))
    return t.groupBy("topic_id", "day").agg(F.count("*").cast("long").alias("posts"),
                                            F.avg("s").alias("sentiment"))


def cutoff_mode_counts(posts: DataFrame, catalog: DataFrame, since: str = HISTORY_START) -> DataFrame:
    """Per eligible asset, matched rows when only topic matches obey the
    cut-off versus when all matches do, from one tagging pass."""
    t = tag_assets(posts.select("__time", "topics", "top_keywords"), catalog, cutoff="topics",
                   since=since)
    in_time = F.col("__time") >= F.lit(since).cast("timestamp_ntz")
    g = t.groupBy("asset").agg(F.count("*").alias("topics_mode"), F.count_if(in_time).alias("all_mode"))
    out = eligible_assets(catalog).select("asset").join(g, "asset", "left")
    tm = F.coalesce("topics_mode", F.lit(0)).cast("long")
    am = F.coalesce("all_mode", F.lit(0)).cast("long")
    return out.select("asset", tm.alias("topics_mode"), am.alias("all_mode"),
                      (tm - am).alias("keyword_only_old"))


def unmatched_daily(rows: DataFrame) -> DataFrame:
    """Per day over all stored rows: rows, rows matching no asset, and those
    split into rows without topics and rows with only unknown topics.  Takes
    rows carrying their matched `assets` computed without a cut-off."""
    none = F.size("assets") == 0
    no_topics = F.coalesce(F.size("topics"), F.lit(0)) <= 0
    return rows.groupBy(F.to_date("__time").alias("day")).agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(none).cast("long").alias("unmatched"),
        F.count_if(none & no_topics).cast("long").alias("no_topics"),
        F.count_if(none & ~no_topics).cast("long").alias("unknown_topics_only"))


# --- DuckDB statements of what the reports return -------------------------------------

_M = MATCHED_POSTS_SQL_CTE

TOP_DOMAINS_SQL = f"""WITH {_M}, c AS (
  SELECT asset, domain, count(*) AS posts FROM m WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT asset, CAST(rank AS INTEGER) AS rank, domain, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY posts DESC, domain) AS rank FROM c)
WHERE rank <= 10"""

TOP_KEYWORDS_SQL = f"""WITH {_M}, k AS (
  SELECT asset, unnest(list_distinct(list_filter(coalesce(top_keywords, []::VARCHAR[]),
                                                 lambda x: x IS NOT NULL))) AS keyword FROM m
), c AS (SELECT asset, keyword, count(*) AS posts FROM k GROUP BY ALL)
SELECT asset, CAST(rank AS INTEGER) AS rank, keyword, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY posts DESC, keyword) AS rank FROM c)
WHERE rank <= 20"""

NEWS_SOCIAL_SQL = f"""WITH {_M}, s AS (
  SELECT asset, CAST(__time AS DATE) AS day, source_type,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s FROM m
), g AS (
  SELECT asset, day,
    count(*) FILTER (WHERE source_type = 'news' AND s IS NOT NULL) AS news_posts,
    count(*) FILTER (WHERE source_type = 'social' AND s IS NOT NULL) AS social_posts,
    avg(s) FILTER (WHERE source_type = 'news') AS news_sentiment,
    avg(s) FILTER (WHERE source_type = 'social') AS social_sentiment
  FROM s GROUP BY ALL
)
SELECT asset, day, news_posts, social_posts, news_sentiment, social_sentiment,
       news_sentiment - social_sentiment AS gap
FROM g WHERE news_posts > 0 AND social_posts > 0"""

SOURCE_TYPE_MIX_SQL = f"""WITH {_M}, g AS (
  SELECT asset, CAST(date_trunc('week', __time) AS DATE) AS week_start, source_type, count(*) AS posts
  FROM m GROUP BY ALL
)
SELECT asset, week_start, source_type, posts,
       posts / sum(posts) OVER (PARTITION BY asset, week_start) AS share FROM g"""

TOPIC_VOLUME_SQL = """WITH t AS (
  SELECT unnest(list_distinct(list_filter(coalesce(topics, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS topic_id,
         CAST(__time AS DATE) AS day, CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s
  FROM posts
)
SELECT topic_id, day, count(*) AS posts, avg(s) AS sentiment FROM t GROUP BY ALL"""

ACTIVITY_SESSIONS_SQL = f"""WITH {_M}, o AS (
  SELECT asset, __time, CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s,
         lag(__time) OVER (PARTITION BY asset ORDER BY __time) AS prev FROM m
), b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR __time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY asset ORDER BY __time ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT asset, min(__time) AS session_start, max(__time) AS session_end, count(*) AS posts,
       avg(s) AS sentiment FROM b GROUP BY asset, sid"""

ROLLING_SENTIMENT_SQL = f"""WITH {_M}, b AS (
  SELECT asset, time_bucket(INTERVAL 15 MINUTE, __time) AS __time, count(*) AS posts,
         sum(CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END) AS ss,
         count(CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END) AS sn
  FROM m GROUP BY ALL
)
SELECT asset, __time,
  sum(posts) OVER w AS posts_24h,
  sum(ss) OVER w / nullif(sum(sn) OVER w, 0) AS sentiment_24h
FROM b WINDOW w AS (PARTITION BY asset ORDER BY __time
                    RANGE BETWEEN INTERVAL '23 hours 45 minutes' PRECEDING AND CURRENT ROW)"""

COVERAGE_SQL = f"""WITH {_M}, g AS (
  SELECT asset, min(__time) AS first_post, max(__time) AS last_post, count(*) AS posts,
         count(DISTINCT time_bucket(INTERVAL 15 MINUTE, __time)) AS active_buckets,
         CAST((epoch(max(time_bucket(INTERVAL 15 MINUTE, __time)))
               - epoch(min(time_bucket(INTERVAL 15 MINUTE, __time)))) / 900 + 1 AS BIGINT) AS grid_buckets
  FROM m GROUP BY asset
)
SELECT c.asset, first_post, last_post, coalesce(posts, 0) AS posts,
       coalesce(active_buckets, 0) AS active_buckets, coalesce(grid_buckets, 0) AS grid_buckets,
       CASE WHEN coalesce(grid_buckets, 0) > 0 THEN 1 - active_buckets / grid_buckets END AS empty_share
FROM cat c LEFT JOIN g USING (asset)"""

CUTOFF_MODE_SQL = """WITH cat AS (
  SELECT asset, list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), f AS (
  SELECT c.asset, p.__time >= TIMESTAMP '2023-10-17 00:00:00' AS recent,
         len(list_intersect(coalesce(p.topics, []::VARCHAR[]), c.tids)) > 0 AS th,
         len(list_intersect(coalesce(p.top_keywords, []::VARCHAR[]), c.kws)) > 0 AS kh
  FROM posts p, cat c
), g AS (
  SELECT asset, count(*) FILTER (WHERE (recent AND th) OR kh) AS topics_mode,
         count(*) FILTER (WHERE recent AND (th OR kh)) AS all_mode
  FROM f GROUP BY asset
)
SELECT asset, topics_mode, all_mode, topics_mode - all_mode AS keyword_only_old FROM g"""

MARKET_INDEX_SQL = f"""WITH {_M}, r AS (
  SELECT DISTINCT rid, time_bucket(INTERVAL 1 HOUR, __time) AS h,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s FROM m
), a AS (SELECT time_bucket(INTERVAL 1 HOUR, __time) AS h, count(DISTINCT asset) AS assets FROM m GROUP BY 1)
SELECT r.h AS __time, count(*) AS posts, any_value(a.assets) AS assets, avg(s) AS sentiment
FROM r JOIN a USING (h) GROUP BY r.h"""

COOCCURRENCE_SQL = f"""WITH {_M}
SELECT x.asset AS asset_a, y.asset AS asset_b, count(*) AS posts,
       min(x.__time) AS first_seen, max(x.__time) AS last_seen
FROM m x JOIN m y ON x.rid = y.rid AND x.asset < y.asset
GROUP BY ALL"""

UNMATCHED_SQL = """WITH cat AS (
  SELECT list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), p AS (
  SELECT *, EXISTS (SELECT 1 FROM cat c
                    WHERE len(list_intersect(coalesce(posts.topics, []::VARCHAR[]), c.tids)) > 0
                       OR len(list_intersect(coalesce(posts.top_keywords, []::VARCHAR[]), c.kws)) > 0) AS hit
  FROM posts
)
SELECT CAST(__time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE NOT hit) AS unmatched,
       count(*) FILTER (WHERE NOT hit AND coalesce(len(topics), 0) = 0) AS no_topics,
       count(*) FILTER (WHERE NOT hit AND coalesce(len(topics), 0) > 0) AS unknown_topics_only
FROM p GROUP BY 1"""

DAILY_SUMMARY_SQL = f"""WITH {_M}
SELECT asset, CAST(__time AS DATE) AS day, count(*) AS posts,
       avg(CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END) AS sentiment,
       count(*) FILTER (WHERE source_type = 'news') / count(*) AS news_share,
       CASE WHEN greatest({", ".join(f"coalesce(sum(emotion_{e}), 0)" for e in EMOTIONS)}) > 0 THEN
         CASE {" ".join(f"WHEN coalesce(sum(emotion_{e}), 0) = greatest({', '.join(f'coalesce(sum(emotion_{x}), 0)' for x in EMOTIONS)}) THEN '{e}'" for e in EMOTIONS)} END
       END AS dominant_emotion
FROM m GROUP BY ALL"""

_GREATEST = "greatest(" + ", ".join(f"emotion_{e}" for e in EMOTIONS) + ")"
_DOMINANT_ROW = ("CASE WHEN " + _GREATEST + " > 0 THEN CASE "
                 + " ".join(f"WHEN emotion_{e} = {_GREATEST} THEN '{e}'" for e in EMOTIONS) + " END END")

DOMINANT_EMOTION_SQL = f"""WITH {_M}, d AS (
  SELECT asset, CAST(__time AS DATE) AS day, {_DOMINANT_ROW} AS emotion FROM m
), g AS (SELECT asset, day, emotion, count(*) AS posts FROM d GROUP BY ALL)
SELECT asset, day, emotion, posts, posts / sum(posts) OVER (PARTITION BY asset, day) AS share
FROM g QUALIFY emotion IS NOT NULL"""

_CHANNEL_OF_ROW = """chans AS (SELECT channel, min(position) AS position FROM channel_rules GROUP BY 1),
mc AS (
  SELECT m.*, c.channel FROM m JOIN chans c ON EXISTS (
    SELECT 1 FROM channel_rules u WHERE u.channel = c.channel AND (
      (u.rule_kind = 'domain' AND u.rule_value = m.domain) OR
      (u.rule_kind = 'source_type' AND u.rule_value = m.source_type)))
)"""

EMOTION_BY_CHANNEL_SQL = f"""WITH {_M}, {_CHANNEL_OF_ROW}, x AS (
  SELECT * FROM mc UNION ALL SELECT m.*, 'all' FROM m
)
""" + "\nUNION ALL\n".join(
    f"SELECT asset, channel, '{e}' AS emotion, count(*) AS rows, "
    f"avg(CASE WHEN isnan(emotion_{e}) THEN NULL ELSE emotion_{e} END) AS mean_score FROM x GROUP BY asset, channel"
    for e in EMOTIONS)

CHANNEL_SHARE_SQL = f"""WITH {_M}, {_CHANNEL_OF_ROW},
days AS (SELECT asset, CAST(__time AS DATE) AS day, count(*) AS n FROM m GROUP BY ALL),
grid AS (SELECT d.asset, d.day, d.n, c.channel FROM days d, (SELECT channel FROM chans UNION ALL SELECT 'none') c),
hit AS (
  SELECT asset, CAST(__time AS DATE) AS day, channel, count(*) AS posts FROM mc GROUP BY ALL
  UNION ALL
  SELECT asset, CAST(__time AS DATE), 'none', count(*) FROM m
  WHERE NOT EXISTS (SELECT 1 FROM channel_rules u WHERE (u.rule_kind = 'domain' AND u.rule_value = m.domain)
                    OR (u.rule_kind = 'source_type' AND u.rule_value = m.source_type))
  GROUP BY ALL
)
SELECT g.asset, g.day, g.channel, coalesce(h.posts, 0) AS posts, coalesce(h.posts, 0) / g.n AS share
FROM grid g LEFT JOIN hit h USING (asset, day, channel)"""

DOMAIN_CANDIDATES_SQL = f"""WITH {_M}, o AS (
  SELECT * FROM m WHERE domain IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM channel_rules u WHERE (u.rule_kind = 'domain' AND u.rule_value = m.domain)
      OR (u.rule_kind = 'source_type' AND u.rule_value = m.source_type))
)
SELECT domain, count(*) AS posts, count(DISTINCT asset) AS assets,
       count(*) FILTER (WHERE source_type = 'news') / count(*) AS news_share
FROM o GROUP BY domain HAVING count(*) >= 100"""

VOLUME_SPIKES_SQL = f"""WITH {_M}, b AS (
  SELECT asset, time_bucket(INTERVAL 15 MINUTE, __time) AS t, count(*) AS v FROM m GROUP BY ALL
), span AS (SELECT asset, min(t) AS lo, max(t) AS hi FROM b GROUP BY 1),
g AS (SELECT asset, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS t FROM span),
d AS (SELECT g.asset, g.t, coalesce(b.v, 0) AS v FROM g LEFT JOIN b USING (asset, t)),
w AS (
  SELECT asset, t, v, row_number() OVER o AS i,
         avg(v) OVER (o ROWS BETWEEN 672 PRECEDING AND 1 PRECEDING) AS baseline_mean,
         stddev_samp(v) OVER (o ROWS BETWEEN 672 PRECEDING AND 1 PRECEDING) AS baseline_sd
  FROM d WINDOW o AS (PARTITION BY asset ORDER BY t)
)
SELECT asset, t AS __time, v AS volume, baseline_mean, baseline_sd, (v - baseline_mean) / baseline_sd AS z
FROM w WHERE i > 96 AND baseline_sd > 0 AND (v - baseline_mean) / baseline_sd > 3"""

RISING_KEYWORDS_SQL = """WITH k AS (
  SELECT CAST(date_trunc('week', __time) AS DATE) AS week_start,
         unnest(list_distinct(list_transform(list_filter(coalesce(top_keywords, []::VARCHAR[]),
                lambda x: x IS NOT NULL), lambda x: lower(trim(x))))) AS keyword
  FROM posts
), w AS (SELECT week_start, keyword, count(*) AS posts FROM k GROUP BY ALL),
c AS (
  SELECT w.week_start, w.keyword, w.posts, coalesce(p.posts, 0) AS prev_posts
  FROM w LEFT JOIN w p ON p.keyword = w.keyword AND p.week_start = w.week_start - 7
  WHERE w.posts >= 20
    AND w.week_start > (SELECT CAST(min(date_trunc('week', __time)) AS DATE) FROM posts)
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, keyword, posts, prev_posts, posts - prev_posts AS growth
FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY posts - prev_posts DESC, keyword) AS rank
      FROM c)
WHERE rank <= 10"""

COMPONENTS_SQL = """WITH RECURSIVE pairs AS (
  SELECT asset_a, asset_b FROM (""" + COOCCURRENCE_SQL + """) WHERE posts >= 50
), e AS (SELECT asset_a AS a, asset_b AS b FROM pairs UNION ALL SELECT asset_b, asset_a FROM pairs),
v AS (
  SELECT asset FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), reach(asset, other) AS (
  SELECT asset, asset FROM v
  UNION
  SELECT r.asset, e.b FROM reach r JOIN e ON e.a = r.other
), comp AS (SELECT asset, min(other) AS component FROM reach GROUP BY asset)
SELECT asset, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
