"""Word pair model against the same model written out over plain dictionaries."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from moodgrid.llm import wordmodel
from moodgrid.llm.wordmodel import discounts, pair_counts, score_by_words, word_model

SCHEMA = "doc_id bigint, text string, _block string, bits string"


def flat_spelling():
    """Two bits for every byte but the first of a text."""
    def spell(data, offsets):
        counted = np.ones(len(data), bool)
        counted[offsets[:-1][np.diff(offsets) > 0]] = False
        return counted * 2.0, counted

    return spell


def words_of(text):
    """(start, end, word) by bytes."""
    return [(m.start(), m.end(), m[0]) for m in re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())]


@pytest.mark.parametrize("block_bytes", [wordmodel.BLOCK_BYTES, 500])
def test_bits_of_all_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(wordmodel, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    pool = ["The", "red", "fox", "née", "ran", "42", "слово", "on", "x" * 300]
    texts = [" ".join(rng.choices(pool, range(9, 0, -1), k=rng.randint(1, 40))) + rng.choice(["", ".", " !!"]) for _ in range(40)]
    texts += [None, "", "?!", "unseen words only", "  the red", texts[0], "fox " * 5000]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    good = docs.filter("doc_id < 25")

    pairs = Counter()
    for text in texts[:25]:
        words = [w for _, _, w in words_of(text)]
        pairs.update(zip([b"", *words], words))
    follows = Counter(w for _, w in pairs)
    total, left = Counter(), Counter()
    frame = lambda counts: spark.createDataFrame([(n,) for n in counts.values()], "n bigint")
    cut, alone = discounts(frame(pairs)), discounts(frame(follows))
    for (v, _), n in pairs.items():
        total[v] += n
        left[v] += cut[min(n, 3) - 1]
    spelled = sum(alone[min(n, 3) - 1] for n in follows.values()) / len(pairs)

    def bits(text):
        size, cost, before = len((text or "").encode()), 0.0, b""
        cost = 2.0 * max(0, size - 1)
        for start, end, word in words_of(text):
            if start:
                p = (follows[word] - alone[min(follows[word], 3) - 1]) / len(pairs) if word in follows else 0
                weight = left[before] / total[before] if before in total else 1
                p = weight * (p + spelled * 2.0 ** (-2 * (end - start)))
                if (before, word) in pairs:
                    p += (pairs[before, word] - cut[min(pairs[before, word], 3) - 1]) / total[before]
                cost += -math.log2(p) - 2.0 * (end - start)
            before = word
        return cost, max(0, size - 1)

    model = word_model(pair_counts(good, "text"))
    got = {r[0]: (r[1], r[2]) for r in score_by_words(docs, "text", model, flat_spelling, "found", ["doc_id"]).select(
        "doc_id", "found.bits", "found.symbols").collect()}
    assert got == {i: pytest.approx(bits(t), rel=1e-4, abs=1e-4) for i, t in enumerate(texts)}
