"""Jobs over the `documents` table, each with its production parameters.

Every job takes a session and the folder of the tables and returns one row for
each document.  Digest columns are SHA-256 in lower-case hexadecimal, so that
results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.contamination import mark_contamination
from moodgrid.llm.languages import identify_language
from moodgrid.llm.licenses import find_licenses
from moodgrid.llm.minhash import near_duplicate_sets
from moodgrid.llm.perplexity import classify_quality
from moodgrid.llm.pieces import encode_pieces
from moodgrid.llm.pseudonyms import pseudonymise
from moodgrid.llm.repeats import remove_repeats
from moodgrid.llm.rules import judge_quality
from moodgrid.llm.secrets import find_secrets
from moodgrid.llm.simhash import near_duplicates

PIECE_MODEL = "piece_bpe_32k.model"
KEY_SETTING = "spark.moodgrid.pseudonymKey"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret named by spark.moodgrid.pseudonymKey.  Without it pseudonyms
    use a public key, which hides values from readers but not from attackers."""
    return spark.conf.get(KEY_SETTING, "moodgrid")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, linked at two or fewer differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable language of every document and whether it is accepted."""
    docs = table(spark, folder, "documents")
    return identify_language(docs, address="source", out="found").select("doc_id", "lang", "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document: the base phrases' places and labels,
    and all labels with the confidence of the surest one."""
    found = find_licenses(table(spark, folder, "documents")).select("doc_id", "licenses.*")
    words = F.transform("base", lambda x: x["word"])
    labels = F.transform("base", lambda x: x["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.transform("found", lambda x: x["label"]))).alias("labels"), "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    return remove_repeats(table(spark, folder, "documents"), window=50).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether the rules keep it."""
    return judge_quality(table(spark, folder, "documents")).select("doc_id", "rules.*")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in it."""
    found = pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark)).select("doc_id", "pseudonyms.*")
    return found.select("doc_id", "text", F.size("found").cast("bigint").alias("n_found"), "found")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: windows of 13 words; a document is
    contaminated when a twentieth of its words is inside them."""
    found = mark_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                               window=13, words_per_hit=20)
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("bigint").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"), "contamination.contaminated", items.alias("items"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and decoded text."""
    found = encode_pieces(table(spark, folder, "documents"), piece_model(), keep_ids=False)
    return found.select("doc_id", "pieces.n_tokens", "pieces.ids_sha256", "pieces.decoded_sha256")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds and all places."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _sha256(places(base)).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good."""
    trusted = table(spark, folder, "labels").filter("quality = 1")
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return classify_quality(docs, trusted, keep_text=False).select("doc_id", "lang", "quality.*")


def documents_alike(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: documents with 85% of their
    three-word shingles in common are linked, and one of each group is kept."""
    found = near_duplicate_sets(table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("component_id") == F.col("doc_id"))
