"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.

Jobs that maintain a stored table write it into a fresh folder under the
cluster's shared folder (spark.checkpoint.dir) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.config import CORRECTED, EMOTIONS, FeatureOptions
from moodgrid.operators import (analytics, approx, channels, correlation, graph, matching, ml, prices,
                                quality)
from moodgrid.operators import catalog as catalog_ops
from moodgrid.operators.aggregate import raw_buckets, restrict_catalog
from moodgrid.operators.channels import load_channels
from moodgrid.plans import report
from moodgrid.plans.features import build_features
from moodgrid.plans.raw_store import RawStore, build_raw
from moodgrid.session import cut_lineage, new_run_dir
from moodgrid.sources import responses, stored, tables


def build_raw_buckets(spark: SparkSession, folder: str, store_root: str | None = None,
                      rebuild: bool = False) -> DataFrame:
    """Raw 15-minute groups per asset, domain and source type for every
    catalogued asset, written partitioned by asset and read back."""
    store = RawStore(spark, store_root or new_run_dir(spark, "raw"))
    return build_raw(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder),
                     store, rebuild=rebuild)


def build_raw_buckets_with_means(spark: SparkSession, folder: str, asset: str | None = None,
                                 topic_id: str | None = None) -> DataFrame:
    """Raw groups with each emotion's mean before its sum, as the stand-alone
    aggregate query returns them; optionally for one asset or topic id."""
    cat = restrict_catalog(tables.asset_catalog(spark, folder), asset, topic_id)
    return raw_buckets(tables.scan_posts(spark, folder), cat, with_means=True)


def raw_buckets_by_period(spark: SparkSession, folder: str, period: str = "1 hour") -> DataFrame:
    """Raw groups at a chosen grain: 1 minute, 15 minutes, 1 hour or 1 day."""
    return raw_buckets(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder),
                       period=period)


# --- feature table and its reports -------------------------------------------

def stored_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Build the raw table into a fresh store and read it back, cutting the
    lineage between the post scan and everything built on the raw table."""
    return build_raw_buckets(spark, folder)


def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as a plan over the posts (no store), for reports that
    read it once."""
    return raw_buckets(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder))


def write_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Write a dense per-asset table (one row per asset and bucket)
    partitioned by asset, rows in time order, and read it back.  Every
    asset's row count follows the time span, not its post volume, so hashing
    on the asset spreads evenly and each asset lands in one file."""
    (df.repartition("asset").sortWithinPartitions("asset", "__time")
       .write.mode("overwrite").partitionBy("asset").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def feature_table(spark: SparkSession, folder: str, opts: FeatureOptions = CORRECTED,
                  raw: DataFrame | None = None) -> DataFrame:
    """The feature table of every asset, stored partitioned by asset."""
    raw = raw_table(spark, folder) if raw is None else raw
    chans = load_channels(tables.channel_rules(spark, folder))
    feats = build_features(raw, chans, opts)
    return write_partitioned(feats, new_run_dir(spark, "features"))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 15-minute feature table: per channel volume, sentiment and
    emotion sums, plus total volume, for every asset."""
    return feature_table(spark, folder)


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every feature column of every asset, from the stored
    feature table."""
    return report.profile_features(feature_table(spark, folder))


def feature_column_families(spark: SparkSession, folder: str) -> DataFrame:
    """Feature column counts by name family, per asset."""
    return report.column_families(feature_table(spark, folder))


def channel_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows and posts each channel takes, per asset, plus rows in none."""
    chans = load_channels(tables.channel_rules(spark, folder))
    return channels.channel_row_counts(raw_table(spark, folder), chans)


def fanout_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets where joining channel slices on time would multiply values."""
    chans = load_channels(tables.channel_rules(spark, folder))
    return channels.fanout_factors(raw_table(spark, folder), chans)


def posts_outside_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day, matched posts that fall in no channel, and posts
    counted in more than one."""
    chans = load_channels(tables.channel_rules(spark, folder))
    raw = raw_table(spark, folder)
    n_ch = F.size(channels.channel_memberships(chans))
    return raw.groupBy("asset", F.to_date("__time").alias("day")).agg(
        F.sum("volume").alias("all_posts"),
        F.sum(F.when(n_ch > 0, F.col("volume")).otherwise(0)).alias("in_channels"),
        F.sum(F.when(n_ch > 1, F.col("volume") * (n_ch - 1)).otherwise(0)).alias("double_counted"),
    ).select("asset", "day", F.col("all_posts").cast("long"), F.col("in_channels").cast("long"),
             (F.col("all_posts") - F.col("in_channels")).cast("long").alias("outside"),
             F.col("double_counted").cast("long"))


# --- matching and catalog ------------------------------------------------------

def _posts_catalog(spark: SparkSession, folder: str):
    return tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder)


def tag_asset_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (post row, asset) match, and whether by topic, keyword or both."""
    return matching.tag_asset_posts(*_posts_catalog(spark, folder))


def asset_post_counts_by_cutoff_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rows per asset when only topic matches obey the cut-off,
    versus when all matches do."""
    return analytics.cutoff_mode_counts(*_posts_catalog(spark, folder))


def keyword_case_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Post keywords missed by the exact match only through case or blanks."""
    return catalog_ops.keyword_case_misses(*_posts_catalog(spark, folder))


def unknown_topic_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Topic ids on posts that no catalogued asset owns."""
    return catalog_ops.unknown_topic_ids(*_posts_catalog(spark, folder))


def catalog_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the asset catalog, one row each."""
    return catalog_ops.catalog_problems(tables.asset_catalog(spark, folder))


def channel_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct channel rules with copies and overlaps between channels."""
    return catalog_ops.channel_rule_checks(tables.channel_rules(spark, folder))


def pending_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued assets without stored raw rows, still to be fetched."""
    return catalog_ops.pending_assets(tables.asset_catalog(spark, folder),
                                      tables.fetched_buckets(spark, folder))


# --- posts quality ---------------------------------------------------------------

def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every post and its delivery counts; the current
    posts table (all columns) is written and read back."""
    current = quality.current_versions(tables.scan_posts(spark, folder))
    path = new_run_dir(spark, "current_posts")
    current.write.mode("overwrite").parquet(path)
    return quality.dedupe_summary(spark.read.schema(current.schema).parquet(path))


def validate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a schema rule, with every rule broken.  Clean rows and
    failing rows are written apart; the failing ones are returned."""
    clean, bad = quality.split_valid_posts(tables.scan_posts(spark, folder))
    root = new_run_dir(spark, "validated_posts")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine").select(
        "post_id", "ingested_at", "reasons")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per publication day, how many posts arrived late and how late."""
    return quality.late_arrivals(tables.scan_posts(spark, folder))


def repeat_delivery_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Per domain, repeated deliveries and posts rescored on redelivery."""
    return quality.repeat_delivery_by_domain(tables.scan_posts(spark, folder))


def posts_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness and validity of every posts column."""
    return quality.column_quality(tables.scan_posts(spark, folder))


# --- prices ------------------------------------------------------------------------

def token_price_series(spark: SparkSession, folder: str, token: str = "quark-coin") -> DataFrame:
    """Price observations of one token since the history cut-off, as stored."""
    return prices.price_series(tables.scan_prices(spark, folder), token)


def price_tick_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored token: tick counts, bad prices, repeats and time range."""
    return prices.tick_quality(tables.scan_prices(spark, folder), tables.asset_catalog(spark, folder))


def clean_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ticks, read back from a table of all ticks in a fresh folder
    that is partitioned by outcome, so dropped ticks stay beside them."""
    judged = prices.judged_ticks(tables.scan_prices(spark, folder))
    path = new_run_dir(spark, "clean_ticks")
    judged.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).filter("outcome = 'clean'").select(
        "token", "__time", "value")


def clean_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised ticks without invalid prices, repeats or isolated spikes."""
    return clean_price_table(spark, folder)


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute open, high, low and close per token from clean ticks."""
    return prices.candles(clean_price_table(spark, folder))


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute log returns per token from consecutive candle closes."""
    return prices.log_returns(prices.candles(clean_price_table(spark, folder)))


def price_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than an hour without a clean tick, per token."""
    return prices.gaps(clean_price_table(spark, folder))


# --- matched-post reports -------------------------------------------------------------

_M_COLS = ["__time", "domain", "source_type", "sentiment", "top_keywords"]
_EMO = [f"emotion_{e}" for e in EMOTIONS]


def _matched(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return analytics.matched(*_posts_catalog(spark, folder), cols)


def _channels(spark: SparkSession, folder: str):
    return load_channels(tables.channel_rules(spark, folder))


def top_domains_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """The ten domains carrying most matched posts of each asset."""
    return analytics.top_domains(_matched(spark, folder, ["domain"]))


def top_keywords_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty keywords on most matched posts of each asset."""
    return analytics.top_keywords(_matched(spark, folder, ["top_keywords"]))


def rising_keywords_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's ten keywords with the largest growth in posts."""
    return analytics.rising_keywords(tables.scan_posts(spark, folder))


def asset_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day: posts, sentiment, news share, dominant emotion."""
    return analytics.daily_summary(_matched(spark, folder, ["__time", "sentiment", "source_type", *_EMO]))


def dominant_emotion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day, matched posts by their strongest emotion."""
    return analytics.dominant_emotion_counts(_matched(spark, folder, ["__time", *_EMO]))


def emotion_profile_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Mean emotion scores per asset and channel, long form."""
    m = _matched(spark, folder, ["domain", "source_type", *_EMO])
    return analytics.emotion_profile_by_channel(m, _channels(spark, folder))


def channel_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day, each channel's share of matched posts."""
    m = _matched(spark, folder, ["__time", "domain", "source_type"])
    return analytics.channel_share_daily(m, _channels(spark, folder))


def news_social_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and day, news minus social mean sentiment."""
    return analytics.news_social_divergence(_matched(spark, folder, ["__time", "source_type", "sentiment"]))


def source_type_mix_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of each source type among an asset's matched posts."""
    return analytics.source_type_mix_weekly(_matched(spark, folder, ["__time", "source_type"]))


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of matched posts per asset split by 30-minute quiet gaps."""
    return analytics.activity_sessions(_matched(spark, folder, ["__time", "sentiment"]))


def rolling_sentiment_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour posts and mean sentiment at each active bucket."""
    return analytics.rolling_sentiment_24h(_matched(spark, folder, ["__time", "sentiment"]))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets more than three deviations above the trailing week."""
    return analytics.volume_spikes(_matched(spark, folder, ["__time", "sentiment"]))


def asset_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """History span and bucket coverage of each asset's matched posts."""
    posts, cat = _posts_catalog(spark, folder)
    return analytics.coverage(analytics.matched(posts, cat, ["__time", "sentiment"]), cat)


def topic_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily posts and mean sentiment per topic id found on posts."""
    return analytics.topic_volume_daily(tables.scan_posts(spark, folder))


def domain_channel_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Busy domains outside every channel, as candidate channel rules."""
    m = _matched(spark, folder, ["domain", "source_type"])
    return analytics.domain_channel_candidates(m, _channels(spark, folder))


def _rows_with_assets(spark: SparkSession, folder: str, cutoff: str = "all") -> DataFrame:
    posts, cat = _posts_catalog(spark, folder)
    slim = posts.select("__time", "sentiment", "topics", "top_keywords")
    return matching.with_matched_assets(slim, cat, cutoff=cutoff)


def asset_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two assets are matched by the same post row."""
    return analytics.cooccurrence(_rows_with_assets(spark, folder))


def market_sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean sentiment of all posts matched to any asset."""
    return analytics.market_sentiment_index(_rows_with_assets(spark, folder))


def unmatched_posts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, post rows matching no asset, by reason."""
    return analytics.unmatched_daily(_rows_with_assets(spark, folder, cutoff="none"))


# --- saved responses and stored raw aggregates ------------------------------------

def _responses(spark: SparkSession, folder: str):
    return responses.load_responses(tables.fetch_responses(spark, folder))


def load_fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses as typed raw rows bound by name; failed or malformed
    responses are written to a quarantine beside the rows."""
    rows, bad = _responses(spark, folder)
    root = new_run_dir(spark, "responses")
    rows.write.mode("overwrite").parquet(f"{root}/rows")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{root}/rows")


def response_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: responses that succeeded, failed or came back empty."""
    return responses.fetch_audit(tables.fetch_responses(spark, folder))


def _parsed_stored(spark: SparkSession, folder: str):
    return stored.parse_stored(tables.fetched_buckets(spark, folder))


def parse_stored_raw_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw aggregates with UTC times; failing rows are written to a
    quarantine with their reason."""
    ok, bad = _parsed_stored(spark, folder)
    root = new_run_dir(spark, "stored_raw")
    ok.write.mode("overwrite").parquet(f"{root}/rows")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(ok.schema).parquet(f"{root}/rows")


def stored_raw_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Stored aggregates whose sums contradict their means, and groups
    stored more than once with different values."""
    return stored.consistency_problems(_parsed_stored(spark, folder)[0])


def raw_response_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Groups missing from saved responses or the stored table, or whose
    volumes differ."""
    return stored.reconcile(_responses(spark, folder)[0], _parsed_stored(spark, folder)[0])


# --- restatement -----------------------------------------------------------------------

def late_data_restatement(spark: SparkSession, folder: str,
                          cut: str = "2024-01-15 00:00:00") -> DataFrame:
    """Feature buckets whose total volume changes once posts that arrived
    after `cut` are added."""
    posts, cat = _posts_catalog(spark, folder)
    chans = _channels(spark, folder)
    early = posts.filter(F.col("ingested_at") <= F.lit(cut).cast("timestamp_ntz"))
    before = build_features(raw_buckets(early, cat), chans).select(
        "asset", "__time", F.col("total_volume").alias("volume_before"))
    after = build_features(raw_buckets(posts, cat), chans).select(
        "asset", "__time", F.col("total_volume").alias("volume_after"))
    j = before.join(after, ["asset", "__time"], "full_outer").select(
        "asset", "__time", F.coalesce("volume_before", F.lit(0)).cast("long").alias("volume_before"),
        F.coalesce("volume_after", F.lit(0)).cast("long").alias("volume_after"))
    return j.withColumn("delta", F.col("volume_after") - F.col("volume_before")).filter(F.col("delta") != 0)


# --- statistics, sketches, graph and models ---------------------------------------------

def _sentiment_and_returns(spark: SparkSession, folder: str):
    posts, cat = _posts_catalog(spark, folder)
    sent = correlation.bucket_sentiment(analytics.matched(posts, cat, ["__time", "sentiment"]))
    rets = prices.log_returns(prices.candles(prices.clean_ticks(tables.scan_prices(spark, folder))[0]))
    return sent, rets, cat


def sentiment_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, correlation of bucket sentiment with the next bucket's
    price return."""
    out = correlation.sentiment_return_correlation(*_sentiment_and_returns(spark, folder), lags=(1,))
    return out.select("asset", "n", "corr")


def lagged_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, correlation of bucket sentiment with returns 0 to 8
    buckets later."""
    return correlation.sentiment_return_correlation(*_sentiment_and_returns(spark, folder),
                                                    lags=tuple(range(9)))


def sentiment_return_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, least squares of the next return on sentiment and log
    post volume."""
    return correlation.sentiment_return_regression(*_sentiment_and_returns(spark, folder))


def emotion_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of emotion scores."""
    return correlation.emotion_correlations(tables.scan_posts(spark, folder))


def approx_distinct_domains_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct domains mentioning each asset per day."""
    return approx.distinct_domains_daily(_matched(spark, folder, ["__time", "domain"]))


def approx_bucket_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of non-empty bucket volume per asset."""
    return approx.bucket_volume_quantiles(_matched(spark, folder, ["__time", "sentiment"]))


def heavy_hitter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords above 0.1% of all keyword occurrences, with their counts."""
    return approx.heavy_hitters(tables.scan_posts(spark, folder))


def approx_distinct_posts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct post ids published per day."""
    return approx.distinct_posts_daily(tables.scan_posts(spark, folder))


def asset_cooccurrence_components(spark: SparkSession, folder: str, min_posts: int = 50) -> DataFrame:
    """Clusters of assets linked, transitively, by frequent co-mention."""
    pairs = asset_cooccurrence(spark, folder).filter(F.col("posts") >= min_posts)
    vertices = matching.eligible_assets(tables.asset_catalog(spark, folder)).select("asset")
    groups = graph.connected_components(pairs, "asset_a", "asset_b")
    labelled = vertices.join(groups, F.col("asset") == F.col("vertex"), "left").select(
        "asset", F.coalesce("component", "asset").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count("*").cast("bigint").alias("size"))
    return labelled.join(sizes, "component").select("asset", "component", "size")


def return_direction_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression of the next return's sign on the feature table,
    scored on the latest fifth of buckets."""
    feats = feature_table(spark, folder)
    cat = tables.asset_catalog(spark, folder)
    rets = prices.log_returns(prices.candles(clean_price_table(spark, folder)))
    # The labelled set is small; materialising it keeps every optimiser pass
    # from recomputing the feature table and the price cleaning.
    data = cut_lineage(ml.direction_dataset(feats, rets, cat))
    cols = [c for c in feats.columns if c not in ("asset", "__time")]
    return ml.train_direction_classifier(data, cols)


def emotion_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-days clustered by their emotion mix into recurring moods."""
    # Stored once: every clustering pass reads the mix, not the posts.
    mix = cut_lineage(ml.daily_emotion_mix(_matched(spark, folder, ["__time", *_EMO])))
    return ml.mood_clusters(mix)


# DuckDB statement of the restatement: per (asset, bucket), posts in any
# channel before and after the arrival cut; changed buckets only.
LATE_DATA_RESTATEMENT_SQL = """WITH cat AS (
  SELECT asset, list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
), ch AS (
  SELECT p.*, EXISTS (SELECT 1 FROM channel_rules u WHERE
      (u.rule_kind = 'domain' AND u.rule_value = p.domain) OR
      (u.rule_kind = 'source_type' AND u.rule_value = p.source_type)) AS in_ch
  FROM posts p
), m AS (
  SELECT c.asset, time_bucket(INTERVAL 15 MINUTE, p.__time) AS __time, p.ingested_at
  FROM ch p, cat c
  WHERE p.in_ch AND p.__time >= TIMESTAMP '2023-10-17 00:00:00'
    AND (len(list_intersect(coalesce(p.topics, []::VARCHAR[]), c.tids)) > 0
         OR len(list_intersect(coalesce(p.top_keywords, []::VARCHAR[]), c.kws)) > 0)
), g AS (
  SELECT asset, __time,
         count(*) FILTER (WHERE ingested_at <= TIMESTAMP '2024-01-15 00:00:00') AS volume_before,
         count(*) AS volume_after
  FROM m GROUP BY ALL
)
SELECT asset, __time, volume_before, volume_after, volume_after - volume_before AS delta
FROM g WHERE volume_after <> volume_before"""


def features_from_stored_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built from stored raw aggregates (times read as
    UTC, failing rows quarantined), emotion means included, so stored
    fetches can be used without re-reading posts."""
    feats = build_features(parse_stored_raw_buckets(spark, folder), _channels(spark, folder))
    return write_partitioned(feats, new_run_dir(spark, "stored_features"))
