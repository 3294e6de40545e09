"""Merkle manifest of a dataset, with proofs for many documents at once.

`seal` hashes every row into a leaf, builds one binary tree for each language
and one over their roots, and stores the nodes.  Who knows only the root can
then tell whether a document is still as it was sealed: its leaf, hashed with
the siblings on its way up, must give the root.

`prove` finds these siblings for any set of leaves.  Leaves are dealt into
blocks of neighbours.  For each block one task works out the smallest set of
nodes that its leaves don't give themselves, these are fetched in one join,
and a second task derives the inner nodes that the proofs share and writes
out every leaf's own proof.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgrid.llm.texts import stored
from moodgrid.session import checked_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_BITS = 10  # a block has 1,024 neighbouring nodes; its task derives as many levels
TOP = "/"  # the tree over the languages' roots
NODE = "tree string, size bigint, level int, position bigint, hash string"
PROOF = "array<struct<left:string,right:string>>"


@dataclass
class Manifest:
    """`leaves`: tree, size, position, rank, leaf and the kept columns of every
    row.  `nodes`: all nodes, leaves included, by tree, level and position.
    `languages`: how many trees the top tree joins."""
    leaves: DataFrame
    nodes: DataFrame
    languages: int


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in bytes and value, or `-` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def seal(docs: DataFrame, fields: tuple[str, ...] = FIELDS, language: str = "lang", order: str = "doc_id",
         keep: tuple[str, ...] = ()) -> Manifest:
    """Manifest of all rows of `docs`.

    A language's leaves ascend by `order`, nulls first; rows that share it
    follow each other in any, but stored, order.  Rows without a language have
    a tree of their own.  Columns in `keep` stay beside the leaves.  An empty
    table has no leaves and no root.
    """
    tree = F.when(F.col(language).isNull(), "").otherwise(F.concat(F.lit("="), language))
    rows = stored(docs.select(tree.alias("tree"), F.col(order).alias("_order"), leaf_hash(*[F.col(f) for f in fields]).alias("leaf"),
                              *keep), "manifest/leaves")
    leaves = _numbered(rows, "_order")
    own = _grow(leaves.select("tree", "size", F.lit(0).alias("level"), "position", F.col("leaf").alias("hash")))
    roots = own.filter(F.col("level") == _height(F.col("size"))).select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "hash")
    ranks = _numbered(stored(roots, "manifest/roots"), "of")
    top = _grow(ranks.select("tree", "size", F.lit(0).alias("level"), "position", "hash"))
    ranked = leaves.join(checked_broadcast(ranks.select(F.col("of").alias("tree"), F.col("position").alias("rank"))), "tree")
    return Manifest(ranked, own.unionByName(top), ranks.count())


def _height(size: Column) -> Column:
    """Levels above the leaves: the binary digits of size - 1."""
    return F.when(size == 1, 0).otherwise(F.length(F.bin(size - 1)))


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """`rows` with each one's `position` among those of its tree, and the tree's `size`.

    Rows are sorted over all tasks, so that a tree of any size, and any number
    of equal rows, spreads over many of them.
    """
    tie = F.monotonically_increasing_id()
    keys = ["tree", order, "_tie"]
    ordered = stored(rows.withColumn("_tie", tie).repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_at", F.monotonically_increasing_id()).drop("_tie"), "manifest/ordered")
    part = F.shiftright("_at", 33).alias("_part")
    runs = ordered.groupBy("tree", part).agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("_part")
    runs = runs.select("tree", "_part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return (ordered.withColumn("_part", part).join(checked_broadcast(stored(runs, "manifest/runs")), ["tree", "_part"])
            .withColumn("position", F.col("_at") + F.col("shift")).drop("_at", "_part", "shift"))


def _parents(level: np.ndarray) -> np.ndarray:
    """Hashes of every two neighbours, or of the last one alone."""
    return np.array([sha256("".join(level[i:i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)], object)


def _derive(nodes: pa.Table) -> pa.Table:
    """The next levels above one block of a tree, as far as its root."""
    tree, size, level = (nodes[c][0].as_py() for c in ("tree", "size", "level"))
    order = np.argsort(nodes["position"].to_numpy())
    hashes, first = nodes["hash"].to_numpy()[order], int(nodes["position"].to_numpy().min())
    rows = []
    for up in range(level + 1, min(level + BLOCK_BITS, (size - 1).bit_length()) + 1):
        hashes, first = _parents(hashes), first >> 1
        rows += [(up, first + i, h) for i, h in enumerate(hashes)]
    levels, positions, hashes = zip(*rows) if rows else ((), (), ())
    return pa.table({"tree": pa.array([tree] * len(rows), pa.string()), "size": pa.array([size] * len(rows), pa.int64()),
                     "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64()),
                     "hash": pa.array(hashes, pa.string())})


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over `leaves`, leaves included."""
    nodes, below = leaves, leaves
    level = 0
    while True:
        below = below.filter(F.col("size") > 1 << level)
        up = stored(below.groupBy("tree", F.shiftright("position", BLOCK_BITS).alias("block"))
                    .applyInArrow(_derive, NODE), "manifest/nodes")
        nodes = nodes.unionByName(up)
        level += BLOCK_BITS
        below = up.filter(F.col("level") == level)
        if below.filter(F.col("size") > 1 << level).isEmpty():
            return nodes


def missing_nodes(positions: np.ndarray, size: int):
    """(level, positions) of the fewest nodes that complete the proofs of the
    leaves at `positions` in a tree of `size` leaves."""
    known, level = np.unique(positions), 0
    while size > 1:
        siblings = known ^ 1
        yield level, siblings[(siblings < size) & ~np.isin(siblings, known)]
        known, size, level = np.unique(known >> 1), (size + 1) // 2, level + 1


def _wanted(languages: int, leaves: pa.Table) -> pa.Table:
    """Coordinates of the nodes that one block's proofs need from elsewhere."""
    tree, size, rank, block = (leaves[c][0].as_py() for c in ("tree", "size", "rank", "block"))
    parts = [(tree, *x) for x in missing_nodes(leaves["position"].to_numpy(), size)]
    parts += [(TOP, *x) for x in missing_nodes(np.array([rank]), languages)]
    rows = [(t, level, int(p)) for t, level, positions in parts for p in positions]
    trees, levels, positions = zip(*rows) if rows else ((), (), ())
    return pa.table({"tree": pa.array([tree] * len(rows), pa.string()), "block": pa.array([block] * len(rows), pa.int64()),
                     "of": pa.array(trees, pa.string()), "level": pa.array(levels, pa.int32()),
                     "position": pa.array(positions, pa.int64())})


def _climb(positions: np.ndarray, hashes: np.ndarray, size: int, fetched: dict) -> tuple[np.ndarray, np.ndarray, str]:
    """Left and right siblings of each leaf (a column for each level), and the root."""
    known, first = np.unique(positions, return_index=True)
    hashes, lefts, rights = hashes[first], [], []
    for level in range((size - 1).bit_length()):
        width = (size - 1 >> level) + 1
        others, found = fetched.get(level, ((), ()))
        at = np.concatenate([known, np.array(others, np.int64)])
        order = np.argsort(at)
        at, all_hashes = at[order], np.concatenate([hashes, np.array(found, object)])[order]
        own = positions >> level
        sibling = np.minimum(own ^ 1, width - 1)  # a last node without sibling finds itself
        beside = np.where(sibling == own, "", all_hashes[np.searchsorted(at, sibling)])
        lefts.append(np.where(own & 1, beside, ""))
        rights.append(np.where(own & 1, "", beside))
        known, hashes = np.unique(at >> 1), _parents_of(at, all_hashes)
    columns = lambda parts: np.array(parts, object).reshape(len(parts), len(positions)).T
    return columns(lefts), columns(rights), hashes[0]


def _parents_of(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Parents of sorted nodes of which every pair is complete."""
    starts = np.flatnonzero(np.r_[True, at[1:] >> 1 != at[:-1] >> 1])
    return np.array([sha256("".join(hashes[a:b]).encode()).hexdigest() for a, b in zip(starts, [*starts[1:], len(at)])], object)


def _expand(languages: int, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf of one block with its proof and the roots."""
    nodes: dict[str, dict[int, tuple[list, list]]] = {}
    for of, level, position, value in zip(*(fetched[c].to_pylist() for c in ("of", "level", "position", "hash"))):
        places, values = nodes.setdefault(of, {}).setdefault(level, ([], []))
        places.append(position)
        values.append(value)
    tree, size, rank = (leaves[c][0].as_py() for c in ("tree", "size", "rank"))
    left, right, subroot = _climb(leaves["position"].to_numpy(), leaves["leaf"].to_numpy(), size, nodes.get(tree, {}))
    top_left, top_right, root = _climb(np.array([rank]), np.array([subroot], object), languages, nodes.get(TOP, {}))
    n = len(leaves)
    wide = lambda own, shared: pa.array(np.hstack([own, np.repeat(shared, n, 0)]).ravel(), pa.string())
    steps = pa.StructArray.from_arrays([wide(left, top_left), wide(right, top_right)], ["left", "right"])
    height = left.shape[1] + top_left.shape[1]
    proofs = pa.ListArray.from_arrays(np.arange(0, (n + 1) * height, height, np.int32) if height else np.zeros(n + 1, np.int32), steps)
    return (leaves.drop_columns(["block"]).append_column("proof", proofs)
            .append_column("subroot", pa.array([subroot] * n)).append_column("root", pa.array([root] * n)))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """`leaves` (rows of the manifest's; all by default) with the columns proof,
    subroot and root.

    A proof lists, from the leaf up to the root, what stands left and right of
    the node on its way: one of the two is empty, or both where a level's last
    node has no sibling.
    """
    languages = manifest.languages

    def want(own: pa.Table) -> pa.Table:
        return _wanted(languages, own)

    def expand(own: pa.Table, fetched: pa.Table) -> pa.Table:
        return _expand(languages, own, fetched)

    blocks = (manifest.leaves if leaves is None else leaves).withColumn("block", F.shiftright("position", BLOCK_BITS))
    wanted = blocks.groupBy("tree", "block").applyInArrow(
        want, "tree string, block bigint, of string, level int, position bigint")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "position", "hash")
    fetched = wanted.join(nodes, ["of", "level", "position"])
    schema = blocks.drop("block").withColumns({
        "proof": F.lit(None).cast(PROOF), "subroot": F.lit("").cast("string"), "root": F.lit("").cast("string")}).schema
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof give."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The hashes of a proof as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
