"""Readers for the input tables.

Every reader returns a lazily scanned DataFrame, so filters and column
selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.config import EMOTION_COLUMNS

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("__time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("domain", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("top_keywords", T.ArrayType(T.StringType())),
        T.StructField("sentiment", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in EMOTION_COLUMNS]
    + [T.StructField("url", T.StringType())]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("__time", T.TimestampNTZType()),
        T.StructField("token", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("topic_ids", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("price_token", T.StringType()),
    ]
)

CHANNEL_RULES_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("rule_value", T.StringType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when its files split into
    fewer tasks than that (a table stored as one row group reads as a single
    task).  Large tables already split into many tasks and are left alone.
    Filters and column pruning still reach the scan below the repartition."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored posts, one row per stored delivery."""
    return spread(read_table(spark, folder, "posts", POSTS_SCHEMA))


def scan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price observations per token."""
    return spread(read_table(spark, folder, "price_ticks", PRICE_SCHEMA))


def asset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Assets with their topic ids, optional keywords and price token."""
    return read_table(spark, folder, "asset_catalog", CATALOG_SCHEMA)


def channel_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that assign a raw row to media channels."""
    return read_table(spark, folder, "channel_rules", CHANNEL_RULES_SCHEMA)


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses of the upstream aggregate queries."""
    return read_table(spark, folder, "fetch_responses", RESPONSES_SCHEMA)


def fetched_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Raw aggregates stored by an earlier fetch, times still as text."""
    df = read_table(spark, folder, "fetched_buckets")
    return df.withColumn("asset", F.col("asset").cast("string"))
