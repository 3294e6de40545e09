"""SimHash near-duplicates through a hierarchical index in Gray order.

Every text gets a 64-bit fingerprint: each bit is the majority vote of the
hashes of its word shingles.  Texts whose fingerprints differ in few bits are
linked, and links are followed transitively.

The index over the distinct fingerprints is a tree whose nodes share a masked
bit pattern.  Its upper levels are distributed: the bits are dealt into one
part more than may differ, so two fingerprints to be linked agree on a whole
part, and each part's value is a node.  A node with too many members is dealt
into parts again; after four levels at most sixteen bits are free.  Inside a
node, fingerprints sorted by Gray rank (neighbours share most bits) are packed
into smaller nodes.  A search adds up the bits that differ from each node's
pattern on the way down and drops whole groups once there are too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import SLICE_ROWS, release_memory
from moodgrid.operators.graph import connected_components
from moodgrid.session import new_run_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
CHUNK = 1 << 16  # shingles hashed at a time
FAN = 8  # children of an index node
FRONTIER = 1 << 20  # search states held at a time
ALL = np.uint64(2 ** 64 - 1)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    n = max(1, len(words) - shingle + 1) if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:min(start + CHUNK, n) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a bigint with the same bits; null reads as empty."""
    def run(texts: pa.Array) -> pa.Array:
        release_memory()
        prints = [fingerprint(t or "", shingle) for i in range(0, len(texts), SLICE_ROWS)
                  for t in texts.slice(i, SLICE_ROWS).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(values: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the tree from the values up to one node for each group.

    Each level is (pattern, own bits, first child, children).  The own bits of
    a node are those its members share and its parent's members don't.
    """
    at = np.arange(len(values))
    levels = [(values, np.full(len(values), ALL), at, np.ones(len(values), np.int64))]
    while True:
        pattern, shared = levels[-1][:2]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        if len(starts) == len(group) and len(levels) > 1:
            break
        place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        first = np.flatnonzero(place % FAN == 0)
        ones = np.bitwise_and.reduceat(pattern | ~shared, first)
        zeros = np.bitwise_or.reduceat(pattern & shared, first)
        same = np.bitwise_and.reduceat(shared, first) & (ones | ~zeros)
        sizes = np.diff(np.r_[first, len(group)])
        levels[-1] = (pattern, shared & ~np.repeat(same, sizes), *levels[-1][2:])
        levels.append((zeros & same, same, first, sizes))
        group = group[first]
    return levels


def search(values: np.ndarray, group: np.ndarray, distance: int):
    """Yields index pairs (i, j), i < j, of one group within `distance` bits.

    `values` must be in Gray order inside each group and groups together.
    """
    levels = index_levels(values, group)
    root = np.cumsum(np.r_[False, group[1:] != group[:-1]])
    todo = [(len(levels) - 1, np.arange(len(values)), root, np.zeros(len(values), np.int64))]
    while todo:
        depth, query, node, differ = todo.pop()
        pattern, own, first, sizes = levels[depth]
        differ = differ + np.bitwise_count((values[query] ^ pattern[node]) & own[node])
        near = differ <= distance
        query, node, differ = query[near], node[near], differ[near]
        if depth == 0:
            later = query < node
            yield query[later], node[later]
            continue
        n = sizes[node]
        for part in np.array_split(np.arange(len(query)), int(n.sum()) // FRONTIER + 1):
            m = n[part]
            child = np.repeat(first[node[part]] - np.r_[0, np.cumsum(m)[:-1]], m) + np.arange(m.sum())
            if len(child):
                todo.append((depth - 1, np.repeat(query[part], m), child, np.repeat(differ[part], m)))


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking every a to its b; a root is the smallest index it covers."""
    while True:
        one, two = roots[a], roots[b]
        apart = one != two
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def _links(distance: int):
    """For each list of fingerprints, links that connect what belongs together."""
    def run(nodes: pa.Array) -> pa.Array:
        sizes = nodes.value_lengths().to_numpy()
        values = nodes.flatten().to_numpy().view(np.uint64)
        group = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((gray_rank(values), group))
        values = values[order]
        roots = np.arange(len(values))
        for a, b in search(values, group, distance) if len(values) else ():
            roots = join_roots(roots, a, b)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        ends = np.r_[0, np.cumsum(np.bincount(group[linked], minlength=len(sizes)))].astype(np.int32)
        pairs = pa.StructArray.from_arrays([values[linked].view(np.int64), values[roots[linked]].view(np.int64)],
                                           ["a", "b"])
        return pa.ListArray.from_arrays(ends, pairs)

    return F.arrow_udf(run, "array<struct<a:bigint,b:bigint>>")


def _part_masks(parts: int, level: int) -> list[int]:
    """Bits of each part: those whose number has a given digit at `level`."""
    masks = [sum(1 << bit for bit in range(64) if bit // parts ** level % parts == part) for part in range(parts)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_links(prints: DataFrame, distance: int = 2, node_limit: int = 5000) -> DataFrame:
    """(a, b): links between the distinct fingerprints in column `print`.

    Not every near pair is listed, but every two within `distance` bits are
    connected through the links.
    """
    parts = distance + 1
    levels = max(1, int(np.ceil(np.log(64) / np.log(parts))))
    rows = prints.select("print", F.lit(0).cast("bigint").alias("mask"), F.lit(0).cast("bigint").alias("pattern"))
    leaves = None
    for level in range(levels, -1, -1):
        node = ["mask", "pattern"]
        large = _stored(rows.groupBy(*node).count().filter(F.col("count") > node_limit).select(*node), "large-nodes")
        last = level == 0 or large.isEmpty()
        small = rows if last else rows.join(large, node, "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        if last:
            break
        masks = F.explode(F.array(*map(F.lit, _part_masks(parts, level - 1))))
        rows = (rows.join(large, node, "left_semi").withColumn("part", masks)
                .select("print", F.col("mask").bitwiseOR(F.col("part")).alias("mask"))
                .withColumn("pattern", F.col("print").bitwiseAND(F.col("mask"))))
    members = leaves.groupBy("mask", "pattern").agg(F.collect_list("print").alias("prints"))
    return (members.filter(F.size("prints") > 1)
            .select(F.explode(_links(distance)("prints")).alias("link")).select("link.*").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row for each row of `docs`.

    component_id is the smallest id among the documents reachable over links
    of at most `distance` differing bits, the document itself included.
    Repeated rows and exact copies share a fingerprint; null and wordless texts
    have fingerprint 0 and are linked like any other.  Null ids get a row but
    never name a component of documents with ids.
    """
    sketches = _stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("print")),
                       "sketches")
    prints = _stored(sketches.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    groups = connected_components(near_links(prints, distance), "a", "b")
    joined = prints.join(groups, prints["print"] == groups["vertex"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    component = joined.join(smallest, "root").select("print", "component_id")
    return sketches.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back."""
    path = new_run_dir(df.sparkSession, f"simhash/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
