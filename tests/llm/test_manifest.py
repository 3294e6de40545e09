"""Merkle manifests against a plain statement of the trees, on rows made up here."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from moodgrid.llm.manifest import folded, leaf_hash, missing_nodes, prove, seal, siblings
from tests.llm import brute

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, position string"


def rows_of(rng, sizes):
    """Documents of each language, with a column named like one of the manifest's."""
    rows = [(rng.randrange(10 ** 6) * 10 + i % 10, rng.choice(["a", None]), lang, rng.choice([3, None]), rng.choice(["é text", "", None]),
             "x", None) for lang, n in sizes.items() for i in range(n)]
    return list({r[0]: r for r in rows}.values())


def leaf(row):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]).encode()).hexdigest()


def test_proofs_of_all_documents(spark):
    rows = rows_of(random.Random(1), {"en": 2500, "de": 7, None: 1, "": 2, "é": 1})
    manifest = seal(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("doc_id",))
    got = {r.doc_id: tuple(r)[1:] for r in prove(manifest).select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("proof")), folded(F.col("leaf"), F.col("proof"))).collect()}
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted([r for r in rows if r[2] == lang], key=lambda r: r[0]) for lang in languages]
    subroots, root, proofs = brute.merkle([[leaf(r) for r in g] for g in groups])
    want = {r[0]: (leaf(r), sub, root, proof, root) for g, sub, own in zip(groups, subroots, proofs) for r, proof in zip(g, own)}
    assert got == want


def test_a_few_leaves_fetch_what_they_lack(spark):
    rows = rows_of(random.Random(2), {"en": 2100, "de": 3})
    manifest = seal(spark.createDataFrame(rows, SCHEMA), keep=("doc_id",))
    some = manifest.leaves.filter("doc_id % 50 = 0")
    proved = prove(manifest, some).select("root", folded(F.col("leaf"), F.col("proof")), folded(F.lit("0"), F.col("proof"))).collect()
    assert len(proved) == some.count() > 10
    assert all(root == good != bad for root, good, bad in proved) and len({r.root for r in proved}) == 1


def test_missing_nodes_are_the_fewest():
    import numpy as np
    found = {(level, int(p)) for level, places in missing_nodes(np.array([0, 1, 4]), 7) for p in places}
    assert found == {(0, 5), (1, 1), (1, 3)}


def test_repeated_rows_nulls_and_a_single_document(spark):
    same = (None, None, None, None, None, None, None)
    manifest = seal(spark.createDataFrame([same] * 5, SCHEMA))
    found = prove(manifest).select("position", "root", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.position for r in found) == list(range(5)) and all(r[1] == r[2] for r in found)
    one = prove(seal(spark.createDataFrame([same], SCHEMA))).first()
    assert one.proof == [] and one.root == one.subroot == one.leaf == sha256(b"-----").hexdigest()
    assert prove(seal(spark.createDataFrame([], SCHEMA))).count() == 0


def test_leaf_hash_tells_null_from_a_hyphen(spark):
    rows = spark.createDataFrame([(None, "-"), ("-", None), ("1:-", ""), ("", "1:-")], "a string, b string")
    assert rows.select(leaf_hash(F.col("a"), F.col("b"))).distinct().count() == 4
