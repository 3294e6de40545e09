"""Emit each post once, at its first arrival, from posts read as a stream.

Seen post ids live in the state of a streaming aggregation, so they survive
restarts; a post id already seen emits nothing however late it comes back.
Among rows of a new id in one micro-batch the earliest arrival wins, ties to
the smallest publication time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

OUTPUT_SCHEMA = "post_id long, __time timestamp_ntz, ingested_at timestamp_ntz"


def first_arrivals(posts_stream: DataFrame) -> DataFrame:
    """Streaming (post_id, __time, ingested_at) of first deliveries, for update mode.

    Within a micro-batch the current time is fixed, also when it is replayed.  An
    id all of whose rows came at one such time is new in this micro-batch.
    """
    seen = posts_stream.select("post_id", "__time", "ingested_at", F.current_timestamp().alias("_batch")).groupBy("post_id").agg(
        F.min(F.struct("ingested_at", "__time")).alias("_first"),
        F.min("_batch").alias("_from"), F.max("_batch").alias("_to"))
    return seen.filter("_from = _to").select("post_id", "_first.__time", "_first.ingested_at")


def run_dedupe_stream(posts_stream: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True):
    """Append first deliveries to a Parquet table, one folder per micro-batch.

    A replayed micro-batch adds only the posts that its first attempt did not
    store, so each is stored exactly once."""
    def append(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/_batch={batch_id}"
        try:
            stored = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(path).select(F.col("post_id").alias("_id"))
            batch = batch.join(stored, F.col("post_id").eqNullSafe(F.col("_id")), "left_anti")
        except AnalysisException:  # the usual case: nothing stored yet
            pass
        batch.write.mode("append").parquet(path)

    writer = (first_arrivals(posts_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(append))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """(post_id, __time, ingested_at) of all posts stored so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).select("post_id", "__time", "ingested_at")
