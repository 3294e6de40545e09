"""Corpus pipeline: from crawled documents to token ids.

STAGES run in order.  Each takes a session, the documents its predecessor kept
and the folder of the tables; all but the last return the same columns.  `run`
applies them to the `documents` table and stores every stage's result in the
shared folder, so a lost executor never repeats earlier stages.

Usage: spark-submit corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.contamination import mark_contamination
from moodgrid.llm.languages import identify_language
from moodgrid.llm.pieces import encode_pieces
from moodgrid.llm.pseudonyms import pseudonymise
from moodgrid.llm.queries import piece_model, pseudonym_key, table
from moodgrid.llm.simhash import near_duplicates
from moodgrid.llm.texts import free_name
from moodgrid.session import new_run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; texts without letters (null and empty
    ones too) and those of no clear language go."""
    out = free_name(docs, "found")
    found = identify_language(docs, address="source", out=out)
    return found.filter(F.col(out)["accepted"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id.
    Rows without an id come last, and of rows with one id any may stay."""
    key = free_name(docs, "row_key")
    path = new_run_dir(spark, "pipeline/keyed")  # stored, as a repeated task could number its rows anew
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_duplicates(keyed, doc_id=key, shingle=3, distance=2).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("component"))
    rows = keyed.select(F.col(key).alias("key"), F.col("doc_id").alias("id")).join(groups, "key")
    first = rows.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "key")).alias("first"))
    path = new_run_dir(spark, "pipeline/copies")
    rows.select("key").join(first.select("first.key"), "key", "left_anti").withColumnRenamed("key", key).write.parquet(path)
    return keyed.join(spark.read.parquet(path), key, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    out = free_name(docs, "found")
    found = mark_contamination(docs, table(spark, sf_dir, "benchmark"), out=out)
    return found.filter(~F.col(out)["contaminated"]).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; n_chars follows the text."""
    out = free_name(docs, "found")
    found = pseudonymise(docs, pseudonym_key(spark), out=out).withColumn("text", F.col(out)["text"])
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with what names it."""
    out = free_name(docs, "found")
    found = encode_pieces(docs, piece_model(), out=out)
    return found.select("doc_id", "lang", "source", f"{out}.n_tokens", f"{out}.ids", f"{out}.decoded_sha256")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline/{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
