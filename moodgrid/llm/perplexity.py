"""Quality classification by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs whose
counts grow with the trusted text (`wordmodel`).  Below the words lies one of
their spelling, of four-symbol sequences, which judges words never seen.  For it
bytes fall into 64 symbols (case-folded letters, digits, each punctuation mark,
three groups of non-ASCII bytes), so it has a fixed greatest size.  A document
is rejected when its perplexity is above the quantile that trusted documents of
its language stay below.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import byte_blocks, free_name
from moodgrid.llm.wordmodel import discount, discounts, pair_counts, score_by_words, stored_lean, word_model

ORDER = 4
BITS = 6  # per symbol


def _symbols() -> np.ndarray:
    """Symbol of every byte; 0 is the blank and every control character."""
    table = np.zeros(256, np.int32)
    for i, letter in enumerate(string.ascii_lowercase):
        table[ord(letter)] = table[ord(letter.upper())] = 1 + i
    table[ord("0"):ord("9") + 1] = 27
    for i, mark in enumerate(string.punctuation):
        table[ord(mark)] = 28 + i
    table[0x80:0xA0], table[0xA0:0xC0], table[0xC0:] = 60, 61, 62
    table[ord("\n")] = 63
    return table


SYMBOLS = _symbols()


def sequences(data: np.ndarray) -> np.ndarray:
    """Number of the symbol sequence ending at each byte but the first three."""
    s = SYMBOLS[data]
    return (s[:-3] << 3 * BITS) | (s[1:-2] << 2 * BITS) | (s[2:-1] << BITS) | s[3:]


def _within(offsets: np.ndarray) -> np.ndarray:
    """Mask of the sequences that lie inside one text."""
    inside = np.ones(int(offsets[-1]), bool)
    for i in range(ORDER - 1):
        inside[np.minimum(offsets[:-1] + i, offsets[1:] - 1)[np.diff(offsets) > 0]] = False
    return inside[ORDER - 1:]


def sequence_counts(texts: DataFrame, text: str) -> DataFrame:
    """(gram, n) over all texts."""
    def count(batches):
        for batch in batches:
            for data, offsets in byte_blocks(batch.column(0), 8 << 20):
                if len(data) >= ORDER:
                    gram, n = np.unique(sequences(data)[_within(offsets)], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"gram": gram.astype(np.int32), "n": n.astype(np.int64)})

    return (texts.select(F.col(text)).mapInArrow(count, "gram int, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(length, gram, seen, backoff): for sequences of each length, the
    discounted probability of their last symbol, and for each context (as a
    row of its own, `seen` null) the weight left to the shorter context.

    The longest sequences use their counts; a shorter one counts how many
    symbols were seen before it.  Counts of 1, 2 and more have discounts of
    their own, estimated from how many sequences have counts 1 to 4.
    """
    parts = None
    level = counts.select("gram", "n")
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            keep = (1 << BITS * length) - 1
            level = level.groupBy(F.col("gram").bitwiseAND(keep).alias("gram")).agg(F.count("*").alias("n"))
        cut = discount(discounts(level))
        context = F.shiftright("gram", BITS)
        left = level.groupBy(context.alias("context")).agg(
            F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("backoff"))
        seen = level.join(left, context == left["context"]).select(
            F.lit(length).alias("length"), "gram", ((F.col("n") - cut) / F.col("total")).alias("seen"),
            F.lit(None).cast("double").alias("backoff"))
        both = seen.unionByName(left.select(F.lit(length).alias("length"), F.col("context").alias("gram"),
                                            F.lit(None).cast("double").alias("seen"), "backoff"))
        parts = both if parts is None else parts.unionByName(both)
    return parts


def model_rows(model: DataFrame) -> dict[int, tuple[np.ndarray, ...]]:
    """(sequences, their discounted probabilities, contexts, their weights) by length."""
    rows = {}
    for length in range(1, ORDER + 1):
        part = model.filter(F.col("length") == length).toArrow()
        gram = part["gram"].to_numpy()
        seen, backoff = (part[c].to_numpy().astype(np.float32) for c in ("seen", "backoff"))
        context = np.isnan(seen)
        rows[length] = gram[~context], seen[~context], gram[context], backoff[context]
    return rows


def surprise_table(rows: dict[int, tuple[np.ndarray, ...]]) -> np.ndarray:
    """Bits of surprise of every possible sequence's last symbol."""
    symbols = 1 << BITS
    table = np.full(symbols, 1 / symbols, np.float32)
    for length in range(1, ORDER + 1):
        gram, seen, context, backoff = rows[length]
        weight = np.ones(symbols ** (length - 1), np.float32)
        weight[context] = backoff
        if length > 1:
            shorter, table = table, np.empty(symbols ** length, np.float32)
            table.reshape(symbols, -1)[:] = shorter
        table.reshape(-1, symbols)[:] *= weight[:, None]
        table[gram] += seen
    np.maximum(table, 1e-12, out=table)
    np.log2(table, out=table)
    return np.negative(table, out=table)


def speller(rows: dict[int, tuple[np.ndarray, ...]]) -> Callable:
    """Function giving the bits of every byte of consecutive texts and whether
    it counts: the first three of a text have nothing before them."""
    table = surprise_table(rows)

    def spell(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) < ORDER:
            return np.zeros(len(data), np.float32), np.zeros(len(data), bool)
        counted = np.append(np.zeros(ORDER - 1, bool), _within(offsets))
        return np.append(np.zeros(ORDER - 1, np.float32), table[sequences(data)]) * counted, counted

    return spell


def classify_quality(docs: DataFrame, trusted: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     language: str = "lang", out: str = "quality", quantile: float = 0.99, margin: float = 0.1,
                     min_trusted: int = 50, prior_length: int = 100, held_out: int = 5, keep_text: bool = True) -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists), without their
    text if `keep_text` is false.

    `trusted` names the ids of documents (column `doc_id`) whose text is good.
    Fields: perplexity per symbol; threshold, the trusted documents' quantile
    for the document's language plus `margin` (a share of it); kept.

    One in `held_out` trusted documents, by a hash of the id, sets thresholds; the
    others are what the model counts.  A language with fewer than `min_trusted`
    of the former, and a null one, uses the quantile over all languages.  Texts
    under four bytes and null ones have the trusted average and are kept.
    Without trusted text everything is kept and the perplexity is null.
    """
    ids = checked_ids(trusted.select(F.col(doc_id)).filter(F.col(doc_id).isNotNull()).distinct())
    judge = F.pmod(F.xxhash64(doc_id), F.lit(held_out)) == 0
    good = docs.join(ids.filter(~judge), doc_id, "left_semi")
    letters = _stored(kneser_ney(_stored(sequence_counts(good, text), "counts")), "model")
    given = [c for c in docs.columns if keep_text or c != text]
    kept = [*[c for c in given if c != out], out]
    if letters.isEmpty():
        nothing = F.lit(None).cast("double")
        return docs.withColumn(out, F.struct(nothing.alias("perplexity"), nothing.alias("threshold"),
                                             F.lit(True).alias("kept"))).select(*kept)
    rows = model_rows(letters)
    words = word_model(_stored(pair_counts(good, text), "pairs"))
    found = free_name(docs, "_found")
    scored = score_by_words(docs, text, words, lambda: speller(rows), found, given)

    bits = F.col(found)["bits"] / F.col(found)["symbols"]
    per_text = scored.join(ids.filter(judge), doc_id, "left_semi").filter(F.col(found)["symbols"] > 0).select(
        F.col(language).alias("_language"), bits.alias("bits"))
    limit = F.percentile_approx("bits", quantile, 10_000)
    mean, everywhere = (x or float(BITS) for x in per_text.agg(F.avg("bits"), limit).first())
    name, highest = free_name(scored, "_language"), free_name(scored, "_limit")
    limits = _stored(per_text.filter("_language is not null").groupBy(F.col("_language").alias(name)).agg(
        limit.alias(highest), F.count("*").alias("trusted")).filter(F.col("trusted") >= min_trusted)
        .select(name, highest), "limits")
    scored = scored.join(limits, F.col(language) == limits[name], "left")
    bits = (F.col(found)["bits"] + mean * prior_length) / (F.col(found)["symbols"] + prior_length)
    highest = F.coalesce(highest, F.lit(everywhere)) * (1 + margin)
    return scored.withColumn(out, F.struct(
        F.pow(F.lit(2.0), bits).alias("perplexity"), F.pow(F.lit(2.0), highest).alias("threshold"),
        (bits <= highest).alias("kept"))).select(*kept)


def checked_ids(ids: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """Ids broadcast while they are few; beyond `limit` a shuffle join takes them."""
    return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back."""
    return stored_lean(df, f"perplexity/{purpose}")
