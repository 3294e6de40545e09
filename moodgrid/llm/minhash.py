"""MinHash near-duplicates: documents that share most of their word shingles.

Two random permutations of the hash values make all coordinates of a
signature (circulant MinHash).  The first scrambles the shingles once; the
second is applied again and again, shifted circularly by one more place each
time, and each shift's smallest value is a coordinate.  Documents that agree on
a whole band of coordinates fall into one bucket and are compared by their full
shingle sets.

Documents with equal sets count as one throughout.  A bucket isn't compared
all against all: its members are compared with one centre first, and what is
alike is joined.  Only buckets that still hold different groups go on.  Their
members outside the centre's group are compared with all others, many at a time
by one matrix product of two blocks of sets, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.simhash import join_roots
from moodgrid.llm.texts import SLICE_ROWS, release_memory, stored
from moodgrid.operators.graph import connected_components
from moodgrid.session import checked_broadcast

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLE = 3
ROWS, BANDS = 5, 32  # at a similarity of 0.85, all bands miss once in 10^8 pairs
CHUNK = 1 << 14  # shingles at a time
BLOCK = 1 << 18  # shingles on either side of a comparison
TEXTS = 1 << 11  # sets on either side; memory grows with their square
STRIP = 1 << 8  # sets whose results are judged at a time
COLUMNS = 1 << 12  # shingles compared at a time


def _mix(x: np.ndarray, one: int, two: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, one), (15, two)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's three-word shingles; of the
    whole text if it has fewer words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    length = min(SHINGLE, len(words))
    mixed = np.full(max(0, len(words) - length + 1) if words else 0, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray, size: int = ROWS * BANDS) -> np.ndarray:
    """Coordinate k is the smallest second(first(shingle) + k)."""
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 2 ** 32 - 1, np.uint32)
    places = _mix(shingles.astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    for start in range(0, len(places), CHUNK):
        np.minimum(least, _mix(places[start:start + CHUNK] + shifts, 0x85EBCA6B, 0xC2B2AE35).min(1), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One number for each band of coordinates."""
    rows = coordinates.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ rows[:, i]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _by_slices(convert, result: str):
    """Column function running `convert` on a few texts at a time; null reads as empty."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            release_memory()
            for i in range(0, len(texts), SLICE_ROWS):
                yield convert([shingle_set(t or "") for t in texts.slice(i, SLICE_ROWS).to_pylist()])

    return F.arrow_udf(run, result)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


def _digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The 128-bit hash of each set in two halves."""
    return tuple(np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets]).T.copy())


def _sketch(sets: list[np.ndarray]) -> pa.Array:
    bands = [band_keys(signature(s)) if len(s) else s.view(np.int64) for s in sets]
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), *_digests(sets), _lists(bands)],
                                      ["n", "a", "b", "bands"])


def _named_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.StructArray.from_arrays([*_digests(sets), _lists(sets)], ["a", "b", "shingles"])


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(node, own): how many of a set's shingles no other set has."""
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("node").alias("node"))
    return holders.filter("sets = 1").groupBy("node").agg(F.count("*").alias("own"))


def _open(members: DataFrame, groups: DataFrame | None, percent: int) -> DataFrame:
    """Members of buckets that still join different groups, with their `part`.

    Left out are members that hold too many shingles of their own to be like
    any other in the bucket."""
    live = members.withColumn("part", F.col("node")) if groups is None else members.join(
        groups.withColumnRenamed("vertex", "node"), "node", "left").select(
        *members.columns, F.coalesce("component", "node").alias("part"))
    mixed = live.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("own").alias("least"))
    return (live.join(mixed.filter("low < high"), "band")
            .filter(100 * (F.col("n") - F.col("own")) >= percent * (F.col("n") + F.col("least"))).select(*members.columns, "part"))


def _centres(members: DataFrame) -> DataFrame:
    """For each bucket the set with the fewest shingles of its own: of copies
    with changes, it is nearest to all others."""
    return members.groupBy("band").agg(F.min(F.struct("own", "node", "n", "part")).alias("c")).select(
        "band", F.col("c.node").alias("centre"), F.col("c.n").alias("m"), F.col("c.own").alias("lone"), F.col("c.part").alias("inner"))


def _star_links(members: DataFrame, centres: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(u, v): members of a bucket that are like its centre."""
    n, own = F.col("n"), F.col("own")
    both = F.least(n - own, F.col("m") - F.col("lone"))
    pairs = (members.join(centres, "band").filter(F.col("node") != F.col("centre"))
             .filter((100 * both >= percent * (both + own + F.col("lone"))) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
             .select(F.col("node").alias("v"), F.col("centre").alias("u")).distinct())
    found = (pairs.join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("two")), "v")
             .join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("one")), "u"))
    shared = F.size(F.array_intersect("one", "two"))
    return found.filter(100 * shared >= percent * (F.size("one") + F.size("two") - shared)).select("u", "v")


def _compare(percent: int, sets: pa.Table) -> pa.Table:
    """Links that connect what is alike among some sets of different parts."""
    nodes, first = np.unique(sets["node"].to_numpy(), return_index=True)
    part = sets["part"].to_numpy()[first]
    lists = sets["shingles"].take(pa.array(first)).combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    _, column, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, place = np.repeat(np.arange(len(nodes)), sizes), np.cumsum(holders > 1) - 1
    row, column = row[holders[column] > 1], place[column[holders[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(nodes), len(nodes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(nodes), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    ones, twos, every = [], [], np.arange(len(nodes))
    for start in range(0, len(nodes), STRIP):
        strip = slice(start, start + STRIP)
        both = shared[strip].astype(np.float64)
        alike = 100 * both >= percent * (sizes[strip, None] + sizes - both)
        one, two = np.nonzero(alike & (every > every[strip, None]) & (part[strip, None] != part))
        ones.append(one + start)
        twos.append(two)
    one, two = np.concatenate(ones), np.concatenate(twos)
    roots = join_roots(np.arange(len(nodes)), one, two)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"u": nodes[roots[linked]], "v": nodes[linked]})


def _paired_blocks(members: DataFrame, centres: DataFrame) -> DataFrame:
    """(band, node, part, i, j): the comparisons (i, j) of two blocks that a member takes part in.

    Most of a large bucket is in one group by now, and only the others must be
    compared, with each other and with it.  Both sides are dealt into blocks of
    about BLOCK shingles or TEXTS sets, whichever is reached first."""
    rows = members.join(centres.select("band", "inner"), "band").withColumn("outer", F.col("part") != F.col("inner")).drop("inner")
    size = lambda side: F.ceil(F.greatest(F.sum(F.when(side, F.col("n")).otherwise(0)) / BLOCK, F.count_if(side) / TEXTS))
    buckets = rows.groupBy("band").agg(size(F.col("outer")).alias("outer_blocks"), size(~F.col("outer")).alias("inner_blocks"),
                                       F.count("*").alias("k"), F.bit_xor(F.xxhash64("node")).alias("same"))
    # Buckets with equal members need one comparison.
    buckets = buckets.groupBy("k", "same", "outer_blocks", "inner_blocks").agg(F.min("band").alias("band")).drop("same", "k")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(F.col(blocks), F.lit(1)))
    upto = lambda blocks: F.when(F.col(blocks) > 0, F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)).otherwise(F.array().cast("array<bigint>"))
    mine = own("outer_blocks")
    meets = F.when(F.col("outer"), F.concat(
        F.transform(upto("outer_blocks"), lambda q: F.struct(F.least(mine, q).alias("i"), F.greatest(mine, q).alias("j"))),
        F.transform(upto("inner_blocks"), lambda q: F.struct(mine.alias("i"), (-1 - q).alias("j")))
    )).otherwise(F.transform(upto("outer_blocks"), lambda q: F.struct(q.alias("i"), (-1 - own("inner_blocks")).alias("j"))))
    return rows.join(buckets, "band").select("band", "node", "part", F.explode(meets).alias("pair")).select("band", "node", "part", "pair.*")


def _block_links(members: DataFrame, centres: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(u, v): links that connect all alike members of a bucket; a task compares two blocks."""
    def compare(block: pa.Table) -> pa.Table:
        return _compare(percent, block)

    return _paired_blocks(members, centres).join(sets, "node").groupBy("band", "i", "j").applyInArrow(compare, "u bigint, v bigint")


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(vertex, component) of all nodes with a link to another one.

    `members` has band, node, n (the size of the node's set) and own."""
    live = stored(_open(members, None, percent), "minhash/members")
    centres = stored(_centres(live), "minhash/centres")
    links = stored(_star_links(live, centres, sets, percent), "minhash/star-links")
    groups = stored(connected_components(links, "u", "v"), "minhash/star-groups")
    rest = live.drop("part").join(centres.select("band", F.col("centre").alias("node")), ["band", "node"], "left_anti")
    rest = stored(_open(rest, groups, percent), "minhash/rest")
    more = stored(_block_links(rest, _centres(rest), sets, percent), "minhash/block-links")
    return groups if more.isEmpty() else stored(connected_components(links.unionByName(more), "u", "v"), "minhash/groups")


def near_duplicate_sets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of `docs`.

    Documents are linked if they share at least `percent` of their distinct
    shingles of three words.  component_id is the smallest id reachable over links, the
    document's own included.  Null, empty and wordless texts have no shingles
    and are linked with nothing, so each is its own component.  Null ids get a
    row but never name a component of documents with ids.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(source.select("doc_id", _by_slices(_sketch, "n bigint, a bigint, b bigint, bands array<bigint>")("text").alias("s"))
                      .select("doc_id", "s.*"), "minhash/sketches")
    nodes = stored(sketches.filter("n > 0").groupBy("a", "b").agg(
        F.min("doc_id").alias("first"), F.max("n").alias("n"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "minhash/nodes")
    members = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("k")).filter("k > 1").select("band")
    members = stored(members.join(shared, "band"), "minhash/candidates")
    wanted = stored(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "a", "b", "first"), "minhash/wanted")
    firsts = checked_broadcast(wanted.select("first", F.lit(True).alias("found")).distinct())
    rows = source.join(firsts, source["doc_id"].eqNullSafe(F.col("first"))).select(F.when(F.col("found"), F.col("text")).alias("text"))
    sets = stored(rows.select(_by_slices(_named_sets, "a bigint, b bigint, shingles array<bigint>")("text").alias("s")).select("s.*")
                  .join(wanted, ["a", "b"]).groupBy("node").agg(F.first("shingles").alias("shingles")), "minhash/sets")
    members = members.join(stored(_own_shingles(sets), "minhash/own"), "node", "left").select(
        "band", "node", "n", F.coalesce("own", F.lit(0)).alias("own"))
    groups = _groups(members, sets, percent)
    roots = nodes.join(groups, nodes["node"] == groups["vertex"], "left").select(
        "a", "b", "first", F.coalesce("component", "node").alias("root"))
    joined = roots.join(roots.groupBy("root").agg(F.min("first").alias("component")), "root").select("a", "b", "component")
    return sketches.join(joined, ["a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
