"""Near-duplicates by shingle sets against all pairs of a few made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from moodgrid.llm import minhash
from moodgrid.llm.minhash import near_duplicate_sets, shingle_set, signature
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, n bigint, band string, first string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in texts], SCHEMA).repartition(3)


def changed(rng, words, n):
    """`words` with n of them replaced."""
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [minhash.BLOCK, 700])
def test_links_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(8)
    bases = [[f"Word{rng.randrange(5000)}" for _ in range(n)] for n in (60, 200, 400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "a a a a a", "a a a"]
    texts += [changed(rng, b, int(len(b) * share)) for b in bases for share in [0, 0, .01, .02, .02, .025, .03, .03, .035, .04, .05, .1] * 4]
    chain = bases[1]
    for _ in range(6):  # each is like the one before, the last isn't like the first
        chain = changed(rng, chain, 4).split()
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_sets(table(spark, enumerate(texts))).collect()}
    assert got == brute.alike(dict(enumerate(texts)), 85)
    assert len({c for _, c in got.values()}) < len(texts) - 30


def test_signatures_estimate_similarity():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(2000)]
    one, two = shingle_set(" ".join(words)), shingle_set(changed(rng, words, 120))
    true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
    assert abs((signature(one, 4000) == signature(two, 4000)).mean() - true) < 0.04


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "A b c d"), (7, "x y z"), (None, "p q r"), (None, None), (7, "a b c d")]
    got = near_duplicate_sets(table(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 1), (1, 2, 1), (None, 2, 1), (7, 2, 1), (7, 1, 7), (None, 1, None), (None, 0, None)], key=str)
    assert near_duplicate_sets(table(spark, rows).filter("doc_id > 9")).count() == 0


def test_blocks_of_short_texts_stay_small(spark):
    # 10,000 sets of 20 shingles in one bucket, none linked yet: few shingles, but 10^8 pairs.
    members = spark.range(10000).selectExpr("1L AS band", "id AS node", "20L AS n", "0L AS own", "id AS part")
    blocks = minhash._paired_blocks(members, minhash._centres(members)).groupBy("band", "i", "j").count()
    assert blocks.agg({"count": "max"}).first()[0] < 2.5 * minhash.TEXTS


def test_comparison_in_strips_finds_every_link():
    # Sets 2k and 2k + 1 share 19 of 20 shingles; others share none.
    count = 3 * minhash.STRIP + 10
    sets = [[(i // 2) * 100 + j for j in range(19)] + [(i // 2) * 100 + 50 + i % 2] for i in range(count)]
    found = minhash._compare(85, pa.table({"node": range(count), "part": range(count), "shingles": sets}))
    assert sorted(zip(*found.to_pydict().values())) == [(i, i + 1) for i in range(0, count, 2)]
