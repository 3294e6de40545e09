"""Trie of conversation prefixes: what many conversations begin with alike.

A conversation's turns become ids in positional columns, and one ROLLUP over
these columns aggregates all prefixes together.  Eight turns fill one block of
columns; a longer conversation continues in further blocks, each grouped by
the node that its earlier turns lead to, so one pass covers any length.

A subtree's totals need no walk over the tree.  Every node is owned by its
smallest member, and a conversation owns all nodes from some depth on.  So a
first ROLLUP finds the owners, each conversation then knows from which depth
on its text is nobody else's, and a second ROLLUP adds that up.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgrid.llm.texts import stored

BLOCK = 8  # turns in one block of columns
STRETCH_BITS = 10  # turns numbered together: 1,024
PIECE_BITS = 12  # conversation ids joined to one text: at most 4,096
TURNS = [f"t{i}" for i in range(BLOCK)]


def number_turns(turns: DataFrame) -> DataFrame:
    """`turns` with `position`: 0 for each conversation's first turn.

    Turns ascend by `turn`, nulls first, then by role and text; a null role or
    text reads as empty.  A conversation is numbered in stretches of turn
    numbers, so that a very long one spreads over many tasks.
    """
    rows = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit("")),
                              "_stretch": F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(-1 << 60))})
    sizes = rows.groupBy("conv_id", "_stretch").agg(F.count("*").alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy("conv_id").orderBy("_stretch")) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("conv_id", "_stretch").orderBy("turn", "role", "text"))
    return (rows.withColumn("_place", place).join(before, ["conv_id", "_stretch"])
            .withColumn("position", F.col("_before") + F.col("_place") - 1).drop("_stretch", "_n", "_before", "_place"))


def _salted(position: Column, a: Column, b: Column) -> Column:
    """Hash of a turn at its place; a node's key is the XOR of those on its path."""
    return F.when(position.isNotNull(), F.xxhash64(position, a, b))


def turn_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every eight turns of a conversation: the turns' ids, and of all
    turns before them the key (a, b) and the bytes."""
    ids = number_turns(turns.filter("conv_id is not null")).select(
        "conv_id", "position", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.octet_length("text").cast("bigint").alias("bytes"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null").distinct(), allowMissingColumns=True)
    slot, turn = F.col("position") % BLOCK, F.struct("a", "b", "bytes")
    blocks = ids.groupBy("conv_id", F.coalesce(F.floor(F.col("position") / BLOCK), F.lit(0)).alias("block")).agg(
        *[F.max(F.when(slot == i, turn)).alias(t) for i, t in enumerate(TURNS)],
        F.bit_xor(_salted(F.col("position"), F.col("a"), F.col("b"))).alias("xa"),
        F.bit_xor(_salted(F.col("position"), F.col("b"), F.col("a"))).alias("xb"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.count("position").alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = lambda c: F.coalesce(c.over(earlier), F.lit(0))
    return blocks.select(
        "conv_id", "block", *TURNS, start(F.bit_xor("xa")).alias("a"), start(F.bit_xor("xb")).alias("b"),
        start(F.sum("bytes")).alias("before"), F.sum("bytes").over(whole).alias("total"), F.sum("n").over(whole).alias("length"),
        F.coalesce(F.bit_xor("xa").over(whole), F.lit(0)).alias("end_a"), F.coalesce(F.bit_xor("xb").over(whole), F.lit(0)).alias("end_b"))


def _rollup(blocks: DataFrame, *measures: str) -> DataFrame:
    """Every node with its key, its parent's key, its depth, the bytes of the
    turns above its last one, and the measures over its members."""
    nodes = blocks.sparkSession.sql(
        f"SELECT block, a, b, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS kept, "
        f"max(before) AS before, {', '.join(measures)} FROM {{blocks}} "
        f"GROUP BY block, a, b, ROLLUP({', '.join(TURNS)})", blocks=blocks)
    kept = F.col("kept")
    last = F.element_at(F.array(*TURNS), F.greatest(kept, F.lit(1)).cast("int"))
    nodes = nodes.filter(F.when(kept == 0, F.col("block") == 0).otherwise(last.isNotNull()))

    def key(start: str, one: str, two: str, count: Column) -> Column:
        out = F.col(start)
        for i, t in enumerate(TURNS):
            place = _salted(F.col("block") * BLOCK + i, F.col(t)[one], F.col(t)[two])
            out = out.bitwiseXOR(F.when(F.lit(i) < count, place).otherwise(F.lit(0)))
        return out

    above = F.col("before")
    for i, t in enumerate(TURNS[:-1]):
        above = above + F.when(F.lit(i) < kept - 1, F.col(t)["bytes"]).otherwise(0)
    return nodes.select(
        key("a", "a", "b", kept).alias("a"), key("b", "b", "a", kept).alias("b"),
        key("a", "a", "b", kept - 1).alias("parent_a"), key("b", "b", "a", kept - 1).alias("parent_b"),
        (F.col("block") * BLOCK + kept).alias("depth"), above.alias("above"), *[m.rpartition(" ")[2] for m in measures])


def _ends(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending.

    Ids are joined in pieces first; a task then reads a node's pieces in order
    and holds one at a time."""
    ends = blocks.filter("block = 0").select("end_a", "end_b", "conv_id")
    pieces = ends.groupBy("end_a", "end_b", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done):
        names, kinds = ("a", "b", "ends_sha256"), (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, kind in enumerate(kinds)], names)

    return (pieces.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "piece")
            .select("end_a", "end_b", "ids").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in `turns`
    (conv_id, turn, role, text; more columns are ignored).

    `conversations` (conv_id) adds conversations without turns.  Columns:
    conv_id, the smallest member's; depth, 0 for the root, which all
    conversations start with; parent_conv_id; n_convs, the members;
    n_children; n_leaves, the childless nodes from here on; saved_tokens, the
    bytes of text that members repeat from here on; ends_sha256 over the ids
    of members that end here, comma-joined.  (conv_id, depth) names a node.

    Rows with a null conv_id are in no conversation and so in no node.  Repeated
    turns count each; without conversations there is no node, not even a root.
    """
    blocks = stored(turn_blocks(turns, conversations), "prefixes/blocks")
    owners = _rollup(blocks, "min(conv_id) AS conv_id", "max(length) AS longest").groupBy("conv_id").agg(
        F.min_by("above", "depth").alias("shared"), F.count_if(F.col("longest") == F.col("depth")).alias("leaf"))
    facts = blocks.join(owners, "conv_id", "left").withColumns({
        "shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = stored(_rollup(
        facts, "min(conv_id) AS conv_id", "count(*) AS n_convs", "sum(leaf) AS n_leaves", "sum(shared) AS shared",
        "min_by(shared, conv_id) AS own_shared"), "prefixes/nodes")
    below = nodes.filter("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("above")
    inner = nodes.join(below, ["a", "b"], "left").join(_ends(blocks), ["a", "b"], "left")
    found = inner.filter("depth > 0").join(parents, ["parent_a", "parent_b"]).unionByName(
        inner.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
