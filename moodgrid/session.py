"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have before it is broadcast to every task.
# Catalog-sized inputs (assets, channel rules, commit logs) stay far below it.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by spark.checkpoint.dir."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/moodgrid/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only when it holds at most `limit` rows.

    Larger inputs are returned unchanged so the join falls back to a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` into the checkpoint folder, so that a lost executor
    recomputes from there rather than from the start of the plan."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
