"""Runnable studies of posts, channels and prices, and the table of everything
fetched earlier.  Each takes a SparkSession and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgrid.config import EMOTION_COLUMNS
from moodgrid.operators import analytics, leadlag, outcomes, suggestions
from moodgrid.operators.channels import load_channels
from moodgrid.plans.jobs import clean_price_table, write_partitioned
from moodgrid.session import new_run_dir
from moodgrid.sources import history, responses, stored, tables


def _inputs(spark: SparkSession, folder: str, *columns: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matched posts with some columns, the catalog, and clean price ticks."""
    catalog = tables.asset_catalog(spark, folder)
    posts = analytics.matched(tables.scan_posts(spark, folder), catalog, ["__time", *columns])
    return posts, catalog, clean_price_table(spark, folder)


def returns_after_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Price returns after an asset's volume spikes, against those at all times."""
    return outcomes.returns_after_spikes(*_inputs(spark, folder, "sentiment"))


def point_in_time_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """What had arrived about each asset at each quarter hour, labelled with
    the return of the next four hours; stored partitioned by asset."""
    rows = outcomes.training_set(*_inputs(spark, folder, "ingested_at", "sentiment", *EMOTION_COLUMNS))
    return write_partitioned(rows, new_run_dir(spark, "training_set"))


def sentiment_portfolio_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns of buying the assets with the best sentiment and selling the worst."""
    return outcomes.portfolio_returns(*_inputs(spark, folder, "ingested_at", "sentiment"))


def source_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often the sentiment of a domain's posts pointed the way prices then moved."""
    return outcomes.source_hit_rates(*_inputs(spark, folder, "domain", "sentiment"))


def channel_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each channel's hourly posts with the others' some hours later."""
    posts = analytics.matched(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder), ["__time", "domain", "source_type"])
    return leadlag.channel_lead_lag(posts, load_channels(tables.channel_rules(spark, folder)))


def catalog_keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords to add to each asset's catalog entry, with the posts each would add."""
    return suggestions.catalog_keyword_candidates(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder))


def consolidate_fetched_history(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses and stored aggregates as one raw table that holds each
    group once, partitioned by asset; what can't be read is quarantined beside
    it with the reason."""
    saved = tables.fetch_responses(spark, folder)
    rows, failed = responses.load_responses(saved)
    parsed, unreadable = stored.parse_stored(tables.fetched_buckets(spark, folder))
    root = new_run_dir(spark, "fetched_history")
    merged = history.consolidate(rows, saved, parsed)
    merged.write.partitionBy("asset").parquet(f"{root}/raw")
    failed.write.parquet(f"{root}/failed_responses")
    unreadable.write.parquet(f"{root}/unreadable_rows")
    return spark.read.schema(merged.schema).parquet(f"{root}/raw").select(*merged.columns)
