"""Hand-worked catalog and spike cases; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from moodgrid.operators.aggregate import restrict_catalog
from moodgrid.operators.graph import connected_components

CATALOG = "asset string, topic_ids array<string>, keywords array<string>"


def test_one_topic_matches_by_that_topic_alone(spark):
    cat = spark.createDataFrame([("a", ["1", "2"], ["gold"]), ("b", ["3"], None)], CATALOG)
    assert [tuple(r) for r in restrict_catalog(cat, topic_id="1").collect()] == [("a", ["1"], None)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(chain, "a", "b").collect()} == {1}
