"""Data-quality reports and clean-up of the posts table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.config import EMOTION_COLUMNS, EMOTIONS
from moodgrid.functions.scores import valid_score
from moodgrid.functions.time import seconds_between
from moodgrid.operators import stats


def current_versions(posts: DataFrame) -> DataFrame:
    """One row per post_id, all columns, plus `copies` and `versions`.

    The chosen row has the latest ingested_at; ties go to a row with a valid
    sentiment, then the greatest sentiment, then the greatest __time.  It is
    picked with `max_by` over an ordering struct, an aggregate Spark combines
    map-side, so even a post id repeated very often costs one partial row per
    task.
    """
    s = valid_score("sentiment")
    row = F.struct(*[F.col(c) for c in posts.columns])
    # Remaining ties go to the greatest domain, then source type, then the
    # whole row, so the choice never depends on task order.
    order = F.struct(F.col("ingested_at"), s.isNotNull().alias("_has"),
                     F.coalesce(s, F.lit(float("-inf"))).alias("_s"), F.col("__time"),
                     F.col("domain"), F.col("source_type"), row.alias("_row"))
    g = posts.groupBy("post_id").agg(
        F.max_by(row, order).alias("_row"), F.count("*").alias("copies"),
        F.count_distinct(row).alias("versions"))
    return g.select("_row.*", F.col("copies").cast("long"), F.col("versions").cast("long"))


def dedupe_summary(current: DataFrame) -> DataFrame:
    return current.select("post_id", "__time", "ingested_at", "domain", "source_type",
                          valid_score("sentiment").alias("sentiment"), "copies", "versions")


def _not_clean(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lower(F.trim(F.col(c))))


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def post_rule_violations() -> Column:
    """Sorted names of the rules a post row breaks (empty when clean)."""
    s = F.col("sentiment")
    emo_bad = reduce(lambda a, b: a | b, [
        F.coalesce(F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1), F.lit(False)) for c in EMOTION_COLUMNS])
    n_null = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in EMOTION_COLUMNS])
    rules = [
        ("domain_missing", _missing("domain")),
        ("domain_not_clean", _not_clean("domain")),
        ("emotion_out_of_range", emo_bad),
        ("emotions_partly_missing", (n_null > 0) & (n_null < len(EMOTION_COLUMNS))),
        ("published_after_arrival", F.col("__time") > F.col("ingested_at")),
        ("sentiment_out_of_range", F.coalesce(F.isnan(s) | (s < -1) | (s > 1), F.lit(False))),
        ("source_type_missing", _missing("source_type")),
        ("source_type_not_clean", _not_clean("source_type")),
    ]
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(rules)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def split_valid_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with all columns unchanged, failing rows with reasons)."""
    tagged = posts.withColumn("reasons", post_rule_violations())
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return clean, bad


def late_arrivals(posts: DataFrame) -> DataFrame:
    """Per publication day: rows, how many arrived more than 1 hour, 1 day or
    7 days late, how many before publication, the largest delay and the
    0.99 quantile of the delay (linear interpolation), found by histogram
    refinement so that no day's delays are buffered together."""
    d = posts.select(F.to_date("__time").alias("day"),
                     seconds_between("__time", "ingested_at").alias("delay"))
    g = d.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_1d"),
        F.count_if(F.col("delay") > 604800).alias("late_7d"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").alias("max_delay_s"))
    p99 = stats.exact_quantile(d, ["day"], "delay", 0.99).withColumnRenamed("q", "p99_delay_s")
    return g.join(p99, "day", "left").select(
        "day", *[F.col(c).cast("long") for c in ("rows", "late_1h", "late_1d", "late_7d", "early")],
        "max_delay_s", "p99_delay_s")


def repeat_delivery_by_domain(posts: DataFrame) -> DataFrame:
    """Per stored domain: rows, distinct posts, exact repeats and posts that
    came back with a changed (non-NULL) sentiment.

    Whole rows contain the post id, so the distinct rows of a domain are the
    sum of the distinct rows of its (domain, post id) groups; one shuffle on
    that key computes everything.
    """
    row = F.struct(*[F.col(c) for c in posts.columns])
    per_post = posts.groupBy("domain", "post_id").agg(
        F.count("*").alias("n"), F.count_distinct(row).alias("distinct_rows"),
        F.count_distinct("sentiment").alias("n_sent"))
    g = per_post.groupBy("domain").agg(
        F.sum("n").alias("rows"), F.count("*").alias("posts"),
        F.sum("distinct_rows").alias("_d"), F.count_if(F.col("n_sent") >= 2).alias("rescored"))
    return g.select("domain", F.col("rows").cast("long"), F.col("posts").cast("long"),
                    (F.col("rows") - F.col("_d")).cast("long").alias("exact_repeats"),
                    F.col("rescored").cast("long"))


def column_quality(posts: DataFrame) -> DataFrame:
    """Per posts column: rows, NULLs, blank strings or empty arrays, NaN
    doubles, and out-of-range scores (sentiment in [-1, 1], emotions in
    [0, 1]; NULL for other columns).  One aggregation over all columns."""
    fields = posts.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"_e{i}"))
        elif isinstance(f.dataType, T.ArrayType):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"_e{i}"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_x{i}"))
            lo = -1.0 if f.name == "sentiment" else 0.0
            if f.name == "sentiment" or f.name.startswith("emotion_"):
                aggs.append(F.count_if(~F.isnan(c) & ((c < lo) | (c > 1))).alias(f"_o{i}"))
    g = posts.agg(*aggs)
    names = set(g.columns)
    entries = []
    for i, f in enumerate(fields):
        def pick(p):
            return F.col(f"{p}{i}").cast("long") if f"{p}{i}" in names else F.lit(0).cast("long")
        out_of_range = (F.col(f"_o{i}").cast("long") if f"_o{i}" in names
                        else F.lit(None).cast("long"))
        entries.append(F.struct(F.lit(f.name).alias("column"), F.col("_rows").cast("long").alias("rows"),
                                pick("_n").alias("nulls"), pick("_e").alias("empties"),
                                pick("_x").alias("nans"), out_of_range.alias("out_of_range")))
    return g.select(F.explode(F.array(*entries)).alias("x")).select("x.*")


# --- DuckDB statements of what the reports return ------------------------------------

LATE_ARRIVALS_SQL = """WITH d AS (
  SELECT CAST(__time AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us(__time)) / 1e6 AS delay FROM posts
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, count(*) FILTER (WHERE delay > 604800) AS late_7d,
       count(*) FILTER (WHERE delay < 0) AS early, max(delay) AS max_delay_s,
       quantile_cont(delay, 0.99) AS p99_delay_s
FROM d GROUP BY 1"""

REPEAT_DELIVERY_SQL = """WITH r AS (SELECT DISTINCT * FROM posts),
g AS (SELECT domain, count(*) AS rows, count(DISTINCT post_id) AS posts FROM posts GROUP BY 1),
d AS (SELECT domain, count(*) AS distinct_rows FROM r GROUP BY 1),
s AS (
  SELECT domain, count(*) AS rescored FROM (
    SELECT domain, post_id FROM posts GROUP BY ALL HAVING count(DISTINCT sentiment) >= 2)
  GROUP BY 1
)
SELECT g.domain, g.rows, g.posts, g.rows - d.distinct_rows AS exact_repeats, coalesce(s.rescored, 0) AS rescored
FROM g JOIN d ON g.domain IS NOT DISTINCT FROM d.domain
LEFT JOIN s ON g.domain IS NOT DISTINCT FROM s.domain"""

DEDUPE_POSTS_SQL = """WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC,
         (sentiment IS NOT NULL AND NOT isnan(sentiment)) DESC,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END DESC NULLS LAST, __time DESC,
         domain DESC NULLS LAST, source_type DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY post_id) AS copies
  FROM posts
), v AS (SELECT post_id, count(*) AS versions FROM (SELECT DISTINCT * FROM posts) GROUP BY 1)
SELECT o.post_id, __time, ingested_at, domain, source_type,
       CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, copies, versions
FROM o JOIN v USING (post_id) WHERE rn = 1"""

VALIDATE_POSTS_SQL = f"""WITH r AS (
  SELECT post_id, ingested_at, list_sort(list_filter([
    CASE WHEN domain IS NULL OR trim(domain) = '' THEN 'domain_missing' END,
    CASE WHEN domain IS NOT NULL AND domain <> lower(trim(domain)) THEN 'domain_not_clean' END,
    CASE WHEN {" OR ".join(f"coalesce(isnan(emotion_{e}) OR emotion_{e} < 0 OR emotion_{e} > 1, false)" for e in EMOTIONS)}
         THEN 'emotion_out_of_range' END,
    CASE WHEN ({" + ".join(f"CAST(emotion_{e} IS NULL AS INTEGER)" for e in EMOTIONS)}) BETWEEN 1 AND 23
         THEN 'emotions_partly_missing' END,
    CASE WHEN __time > ingested_at THEN 'published_after_arrival' END,
    CASE WHEN coalesce(isnan(sentiment) OR sentiment < -1 OR sentiment > 1, false) THEN 'sentiment_out_of_range' END,
    CASE WHEN source_type IS NULL OR trim(source_type) = '' THEN 'source_type_missing' END,
    CASE WHEN source_type IS NOT NULL AND source_type <> lower(trim(source_type)) THEN 'source_type_not_clean' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM posts
)
SELECT * FROM r WHERE len(reasons) > 0"""


def _column_quality_sql() -> str:
    from moodgrid.sources.tables import POSTS_SCHEMA
    parts = []
    for f in POSTS_SCHEMA.fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            empt = f"count(*) FILTER (WHERE trim({c}) = '')"
        elif isinstance(f.dataType, T.ArrayType):
            empt = f"count(*) FILTER (WHERE len({c}) = 0)"
        else:
            empt = "0"
        nans = f"count(*) FILTER (WHERE isnan({c}))" if isinstance(f.dataType, T.DoubleType) else "0"
        if c == "sentiment":
            oor = f"count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < -1 OR {c} > 1))"
        elif c.startswith("emotion_"):
            oor = f"count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < 0 OR {c} > 1))"
        else:
            oor = "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"CAST({empt} AS BIGINT) AS empties, CAST({nans} AS BIGINT) AS nans, "
                     f"CAST({oor} AS BIGINT) AS out_of_range FROM posts")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of the per-column completeness and validity counts.
COLUMN_QUALITY_SQL = _column_quality_sql()
