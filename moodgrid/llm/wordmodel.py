"""Word pairs of trusted text and their use on documents.

An interpolated modified Kneser-Ney model of words: the probability of a word
after the one before it leans on how many words it follows, and that on its
spelling.  The counts grow with the trusted text, so they are never sent whole
to a task.  Documents are dealt into blocks; a block asks once for each of its
distinct pairs and words; questions and counts meet in shards by pair; the
answers return to their block, which then scores its texts.

A word is a run of letters, digits and non-ASCII characters, known by 32 bits
of its hash.  A gram is the hash of the word before (0 at the start of a text)
above the word's own; a word alone is a gram with 0 as the second half.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.llm.texts import WORD_BYTES, byte_blocks, free_name, stored

BLOCK_BYTES = 16 << 20  # text of a block, about
PIECE_BYTES = 1 << 20  # text handled at a time
SHARD_BYTES = 32 << 20  # text for which there is one more shard
FOLDED = np.frombuffer(WORD_BYTES, np.uint8)
LOW = (1 << 32) - 1
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, gram) of every word of consecutive texts."""
    folded = FOLDED[data]
    inside = folded != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    start = np.flatnonzero(first)
    if not len(start):
        return start, start, start.astype(np.uint64)
    letters = folded[inside]
    begin = np.flatnonzero(first[inside])
    length = np.diff(np.append(begin, len(letters)))
    power = np.cumprod(np.full(length.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(begin.astype(np.int32), length)
    word = np.add.reduceat(power[place] * (letters + np.uint64(1)), begin)
    word = (word ^ word >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    word = np.maximum(word >> np.uint64(32), np.uint64(1))
    before = np.append(np.uint64(0), word[:-1])
    opening = np.searchsorted(start, heads)
    before[opening[opening < len(start)]] = 0
    return start, start + length, before << np.uint64(32) | word


def pair_counts(texts: DataFrame, text: str) -> DataFrame:
    """(gram, n) over all texts; equal pairs of a block are counted before they move."""
    def count(batches):
        for batch in batches:
            for data, offsets in byte_blocks(batch.column(0), 4 << 20):
                gram, n = np.unique(word_places(data, offsets)[2], return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "n": n.astype(np.int64)})

    return (texts.select(F.col(text)).mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def discounts(level: DataFrame) -> list[float]:
    """What counts `n` of 1, 2 and more lose, by how many counts are 1 to 4."""
    have = level.agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x or 0) for x in have)
    rate = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(
        (1 - 2 * rate * n2 / n1, 2 - 3 * rate * n3 / n2, 3 - 4 * rate * n4 / n3))]


def discount(off: list[float]):
    """The discount of a row's count `n`."""
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


def word_model(counts: DataFrame) -> DataFrame:
    """(gram, seen, total, backoff) from stored pair counts.

    A pair's `seen` is its discounted count; a word's is its discounted share of
    all distinct pairs.  `total` and `backoff` belong to words as contexts: their
    count, and the weight they leave to the word alone.  The gram 0 holds the
    start of a text, and in `seen` the weight left to the spelling.
    """
    cut = discount(discounts(counts))
    pairs = counts.select("gram", (F.col("n") - cut).alias("seen"), F.lit(0.0).alias("total"), F.lit(0.0).alias("backoff"))
    follows = counts.groupBy(F.shiftleft("gram", 32).alias("gram")).agg(F.count("*").alias("n"))
    alone = discount(discounts(follows))
    distinct, left = follows.agg(F.sum("n"), F.sum(alone)).first()
    words = follows.select("gram", ((F.col("n") - alone) / (distinct or 1)).alias("seen"),
                           F.lit(0.0).alias("total"), F.lit(0.0).alias("backoff"))
    contexts = counts.groupBy(F.col("gram").bitwiseAND(F.lit(~LOW)).alias("context")).agg(
        F.sum("n").cast("double").alias("total"), (F.sum(cut) / F.sum("n")).alias("backoff"))
    contexts = contexts.select(
        F.col("context").alias("gram"), F.when(F.col("context") == 0, (left or 0) / (distinct or 1)).otherwise(0.0).alias("seen"),
        "total", "backoff")
    singles = words.unionByName(contexts).groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("seen", "total", "backoff")])
    return pairs.unionByName(singles)


def _short(gram: np.ndarray) -> np.ndarray:
    """32 bits that tell the grams of one shard apart."""
    return (gram * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32)


def _by_shard(gram: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of grams by shard, and the first place of every shard in it."""
    shard = ((gram ^ gram >> np.uint64(32)) & np.uint64(shards - 1)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _words(pairs: np.ndarray) -> np.ndarray:
    """The distinct words of some pairs as grams, after the start of a text."""
    return np.unique(np.append(pairs << np.uint64(32), np.uint64(0)))


def pack(model: pa.Table) -> pa.Table:
    """One row for a shard of the model: its grams in order, and what is known of each."""
    short = _short(model["gram"].to_numpy().view(np.uint64))
    order = np.argsort(short)
    columns = {c: model[c].to_numpy()[order].astype(np.float32) for c in ("seen", "total", "backoff")}
    return pa.table({"shard": model["shard"][:1], **{
        c: pa.array([x.tobytes()], pa.binary()) for c, x in {"short": short[order], **columns}.items()}})


def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What the model knows for all questions of one shard; zero for what it lacks."""
    column = lambda name, kind: np.frombuffer(model[name][0].as_py() if len(model) else b"", kind)
    known = np.append(column("short", np.uint32), np.uint32(0))
    columns = [np.append(column(c, np.float32), np.float32(0)) for c in ("seen", "total", "backoff")]

    def look_up(keys: bytes, wanted: list[np.ndarray]) -> bytes:
        keys = np.frombuffer(keys, np.uint32)
        order = np.argsort(keys)
        at = np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(known[:-1], keys[order])
        at[known[at] != keys] = len(known) - 1
        return np.concatenate([column[at] for column in wanted]).tobytes()

    return pa.table({
        "block": asked["block"], "shard": asked["shard"],
        "pairs": pa.array([look_up(k.as_py(), columns[:1]) for k in asked["pairs"]], pa.binary()),
        "words": pa.array([look_up(k.as_py(), columns) for k in asked["words"]], pa.binary())})


def pair_chances(pairs: np.ndarray, shards: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For every distinct pair of a block, as logarithms to base 2: the
    probability its counts give, and the weight they leave to the spelling."""
    answers = answers.sort_by("shard")
    words = _words(pairs)
    seen, single = np.zeros(len(pairs), np.float32), np.zeros((3, len(words)), np.float32)
    seen[_by_shard(pairs, shards)[0]] = np.frombuffer(b"".join(answers["pairs"].to_pylist()), np.float32)
    single[:, _by_shard(words, shards)[0]] = np.concatenate(
        [np.frombuffer(a, np.float32).reshape(3, -1) for a in answers["words"].to_pylist()], axis=1)
    share, total, backoff = single
    before = np.searchsorted(words, pairs >> np.uint64(32) << np.uint64(32))
    left = np.where(total > 0, backoff, 1)[before]
    known = seen / np.maximum(total, 1)[before] + left * share[np.searchsorted(words, pairs << np.uint64(32))]
    with np.errstate(divide="ignore"):  # an unknown word has its spelling alone
        return np.log2(known), np.log2(left * share[0])


def score_by_words(docs: DataFrame, text: str, model: DataFrame, spelling: Callable, out: str,
                   keep: list[str], passes: int = 4) -> DataFrame:
    """Columns `keep` of `docs` with a struct column `out`: the bits and the number
    of symbols of each text.

    `spelling()` is called once a block and gives a function of (bytes, offsets)
    returning the bits of every byte and whether it counts.  Rows equal in every
    column share a block.  Each of `passes` scores its part of the blocks and frees
    the disk that moving them took before the next one starts.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = 1 << max(6, (size // SHARD_BYTES).bit_length())
    given, block = docs.columns, free_name(docs, "_block")
    dealt = docs.withColumn(block, F.pmod(F.xxhash64(*given), F.lit(size // BLOCK_BYTES + passes)))

    def ask(table: pa.Table) -> pa.Table:
        pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *[
            np.unique(word_places(*piece)[2]) for chunk in table[text].chunks for piece in byte_blocks(chunk, PIECE_BYTES)]]))
        columns = {"block": pa.array([table[block][0].as_py()] * shards, pa.int64()), "shard": pa.array(range(shards), pa.int32())}
        for name, gram in (("pairs", pairs), ("words", _words(pairs))):
            order, ends = _by_shard(gram, shards)
            keys = _short(gram[order])
            columns[name] = pa.array([keys[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table(columns)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        pieces = [(*piece, *word_places(*piece)) for chunk in table[text].chunks for piece in byte_blocks(chunk, PIECE_BYTES)]
        pairs, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *[p[-1] for p in pieces]]), return_inverse=True)
        (known, left), spell = pair_chances(pairs, shards, answers), spelling()
        bits, symbols, done = [np.zeros(0)], [np.zeros(0)], 0
        for data, offsets, start, end, _ in pieces:
            cost, counted = spell(data, offsets)
            own, done = place[done:done + len(start)], done + len(start)
            until = np.append(0.0, np.cumsum(cost, dtype=np.float64))
            spelled = until[end] - until[start]
            # A word at the very start of a text is only spelled.
            gain = np.where(counted[start], -np.logaddexp2(known[own], left[own] - spelled) - spelled, 0)
            gained = np.append(0.0, np.cumsum(gain))[np.searchsorted(start, offsets)]
            bits.append(np.diff(until[offsets] + gained))
            symbols.append(np.diff(np.append(0, np.cumsum(counted))[offsets]))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.float64()) for x in (bits, symbols)], ["bits", "symbols"])
        return table.select(given).append_column(out, found)

    shard = F.col("gram").bitwiseXOR(F.shiftrightunsigned("gram", 32)).bitwiseAND(F.lit(shards - 1)).cast("int")
    reply = "block bigint, shard int, pairs binary, words binary"
    packed = stored_lean(model.withColumn("shard", shard).groupBy("shard").applyInArrow(
        pack, "shard int, short binary, seen binary, total binary, backoff binary"), "perplexity/shards")
    schema = T.StructType(docs.schema.fields + [T.StructField(out, T._parse_datatype_string("bits double, symbols double"))])
    parts = []
    for i in range(passes):
        part = dealt.filter(F.col(block) % passes == i)
        answers = (part.groupBy(block).applyInArrow(ask, reply).groupBy("shard")
                   .cogroup(packed.groupBy("shard")).applyInArrow(answer, reply))
        parts.append(stored_lean(part.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(score, schema)
                                 .select(*keep, out), "perplexity/scored"))
    return reduce(DataFrame.unionAll, parts)


def stored_lean(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back; its shuffle files go as
    soon as it is written, not when the driver next collects garbage."""
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return stored(df, purpose)
    finally:
        conf.set(CLEANUP, before)
