import pytest
from pyspark.sql import functions as F

from moodgrid.config import raw_columns
from moodgrid.operators import aggregate
from moodgrid.operators.matching import TAG_ASSET_POSTS_SQL, tag_asset_posts
from moodgrid.plans import jobs
from moodgrid.sources import tables

from .conftest import data_dir
from .oracle import assert_same, duck


def test_raw_buckets_match_sql(spark):
    folder = data_dir()
    got = jobs.build_raw_buckets(spark, folder)
    assert got.columns == raw_columns(False)
    assert_same(got, duck(folder, aggregate.RAW_BUCKETS_SQL))


def test_raw_buckets_with_means_match_sql(spark):
    folder = data_dir()
    got = jobs.build_raw_buckets_with_means(spark, folder)
    assert got.columns == raw_columns(True)
    assert_same(got, duck(folder, aggregate.RAW_BUCKETS_WITH_MEANS_SQL))


def test_hourly_buckets_match_sql_and_sum_law(spark):
    folder = data_dir()
    hourly = jobs.raw_buckets_by_period(spark, folder, "1 hour")
    assert_same(hourly, duck(folder, aggregate.RAW_BUCKETS_HOURLY_SQL))
    minute = jobs.raw_buckets_by_period(spark, folder, "1 minute")
    total = lambda df: df.agg(F.sum("volume")).first()[0]
    assert total(minute) == total(hourly)


def test_tag_asset_posts_match_sql(spark):
    folder = data_dir()
    got = tag_asset_posts(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder))
    assert_same(got, duck(folder, TAG_ASSET_POSTS_SQL))
