"""15-minute price candles maintained from ticks read as a stream.

A tick can change the candles of every bucket within one hour of it: it may
be a spike itself, or it may turn a neighbour into a spike or back.  Each
micro-batch therefore

1. appends its ticks to a tick history, partitioned by day and sorted by
   token, under a folder named for the batch, so a replayed batch
   overwrites itself;
2. lists the (token, bucket) pairs within one hour of its valid ticks;
3. reads from the history only the days around those buckets (partition
   pruning), cleans them exactly as the batch job does, and recomputes the
   candles of the affected buckets;
4. upserts those candles, removing buckets left without clean ticks.

Late ticks update their old candles however late they come, and after the
whole table has arrived the candles equal the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from moodgrid.functions.time import epoch_micros, from_epoch_micros, period_seconds, time_floor
from moodgrid.operators.prices import HOUR_US, candles, clean_ticks
from moodgrid.plans.raw_store import GenerationStore
from moodgrid.session import checked_broadcast, cut_lineage

CANDLE_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()), T.StructField("__time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("ticks", T.LongType()),
])
_HISTORY_SCHEMA = T.StructType([
    T.StructField("__time", T.TimestampNTZType()), T.StructField("token", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("_tok", T.StringType()), T.StructField("_batch", T.LongType()),
    T.StructField("_day", T.DateType()),
])


def candle_store(spark: SparkSession, root: str) -> GenerationStore:
    return GenerationStore(spark, root, CANDLE_SCHEMA, "token")


def _nearby_buckets(ticks: DataFrame, period: str) -> DataFrame:
    """(token, bucket) of every bucket within one hour of a tick."""
    step = period_seconds(period) * 1_000_000
    us = epoch_micros("__time")
    lo = epoch_micros(time_floor(from_epoch_micros(us - HOUR_US), period))
    hi = epoch_micros(time_floor(from_epoch_micros(us + HOUR_US), period))
    return ticks.select(F.col("_tok").alias("token"),
                        F.explode(F.sequence(lo, hi, F.lit(step))).alias("_b")).select(
        "token", from_epoch_micros(F.col("_b")).alias("__time")).distinct()


def run_candle_stream(ticks_stream: DataFrame, history_path: str, store: GenerationStore,
                      checkpoint: str, period: str = "15 minutes", available_now: bool = True):
    spark = ticks_stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        norm = batch.select("__time", "token", "value",
                            F.lower(F.trim("token")).alias("_tok"), F.to_date("__time").alias("_day"))
        norm.sortWithinPartitions("_tok", "__time").write.mode("overwrite").partitionBy("_day").parquet(
            f"{history_path}/_batch={batch_id}")
        valid = norm.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") > 0))
        affected = _nearby_buckets(valid, period).persist()
        days = affected.select(F.col("token").alias("_tok"), F.explode(F.sequence(
            F.date_sub(F.to_date("__time"), 1), F.date_add(F.to_date("__time"), 1))).alias("_day")).distinct()
        day_list = days.select("_day").distinct()
        try:
            hist = spark.read.schema(_HISTORY_SCHEMA).parquet(history_path)
        except AnalysisException:
            affected.unpersist()
            return
        context = (hist.join(checked_broadcast(day_list), "_day", "left_semi")
                   .join(checked_broadcast(days), ["_tok", "_day"], "left_semi")
                   .select("__time", "token", "value"))
        clean, _ = clean_ticks(context)
        inside = clean.withColumn("_b", time_floor("__time", period)).join(
            affected.withColumnRenamed("__time", "_b"), ["token", "_b"], "left_semi").drop("_b")
        fresh = cut_lineage(candles(inside, period))  # used twice, and cleaning is most of the work
        gone = affected.join(fresh.select("token", "__time"), ["token", "__time"], "left_anti")
        store.upsert(fresh, ["token", "__time"], deleted=gone)
        affected.unpersist()

    writer = (ticks_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
