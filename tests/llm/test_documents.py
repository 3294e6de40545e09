"""Each operator against a plain statement of its result, on texts made up here."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from moodgrid.llm.contamination import mark_contamination
from moodgrid.llm.languages import identify_language
from moodgrid.llm.licenses import find_licenses, license_finder
from moodgrid.llm.perplexity import classify_quality
from moodgrid.llm.pseudonyms import Permuter, luhn_digit, pseudonymise, pseudonymiser
from moodgrid.llm.repeats import _compare_regions, remove_repeats, suffix_sort
from moodgrid.llm.rules import judge_quality
from moodgrid.llm.secrets import find_secrets
from moodgrid.llm.simhash import near_duplicates, near_links
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, lang string, source string, found string, _host string"


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", "a.example", "x", None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng, n):
    return " ".join(rng.choice(["Alpha", "beta,", "gamma", "delta.", "élan", "zeta\n", "eta", "iota"]) + str(rng.randint(0, 60))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, blanks, nulls and one long text."""
    rng = random.Random(5)
    shared, base = prose(rng, 30), prose(rng, 300)
    near = [base.replace("alpha", "other", 1) + f" end{i}" for i in range(6)]
    own = [prose(rng, rng.randint(1, 60)) + (" " + shared + " " if i % 2 else "") + prose(rng, 20) for i in range(12)]
    return [None, "", " \t\n", "one", "Two words", base, base, *near, *own, shared, "ab" * 80, "ab" * 90, prose(rng, 3000)]


def test_near_duplicates(spark, texts):
    got = {r[0]: (int(r[1], 16), r[2]) for r in near_duplicates(table(spark, texts)).collect()}
    prints = {i: brute.fingerprint(t) for i, t in enumerate(texts)}
    groups = brute.components(prints, 2)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_links_survive_nodes_that_are_split(spark):
    rng = random.Random(1)
    base = rng.getrandbits(63)
    prints = {base ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) ^ (rng.getrandbits(2) << 60) for _ in range(300)}
    rows = spark.createDataFrame([(p if p < 2 ** 63 else p - 2 ** 64,) for p in prints], "print bigint")
    want = brute.components({p: p for p in prints}, 2)
    for limit in (5000, 20):
        up = {p: p for p in prints}

        def find(p):
            while up[p] != p:
                p = up[p]
            return p
        for a, b in near_links(rows, node_limit=limit).collect():
            a, b = find(a % 2 ** 64), find(b % 2 ** 64)
            up[max(a, b)] = min(a, b)
        assert {p: find(p) for p in prints} == want


def test_repeats(spark, texts):
    got = {r.doc_id: (r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_repeats(table(spark, texts)).collect()}
    assert got == brute.without_repeats(dict(enumerate(texts)), 50)


def test_suffix_sort_orders_and_measures():
    import numpy as np
    rng = random.Random(2)
    group = np.sort(np.array([rng.randrange(9) for _ in range(500)]))
    strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(12))) for _ in group]
    order, lcp = suffix_sort(strings, group, 12)
    pairs = [(group[i], strings[i]) for i in order]
    assert pairs == sorted(pairs)
    for (g, a), (h, b), n in zip(pairs, pairs[1:], lcp[1:]):
        assert n == (len(os.path.commonprefix([a, b])) if g == h else -1)


def test_quality_rules(spark, texts):
    rng = random.Random(3)
    bad = ["buy now!! " * 30, " | ".join("abcdefghij"[i % 10] * 3 + str(i) for i in range(40)), "same line here\n" * 4]
    rows = judge_quality(table(spark, texts + bad)).select("doc_id", "rules.*").collect()
    for r in rows:
        text = (texts + bad)[r.doc_id] or ""
        words = re.findall(brute.BLANK, text)
        lines = [x for x in text.split("\n") if re.search(brute.BLANK, x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 999 else set()
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if len(words) < 999:
            assert r.n_repeat_words == len(covered)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in rows if r.kept}
    assert 5 in kept and not kept & set(range(len(texts), len(texts) + 3))


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_contamination(spark, block_bytes):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:20])), (2, "Short, ITEM!"), (2, "short item"), (None, "nobody knows"), (4, None), (10, "w3 w4")]
    docs = ["x " * 9 + " ".join(words[2:17]).upper(), "a short--item, and short item", "nobody knows", None, "", "w3 w4 " + "y " * 200,
            " ".join(words[30:60]), "éà W3\tw4"]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = mark_contamination(table(spark, docs), bench, block_bytes=block_bytes)
    for r in got.select("doc_id", "text", "contamination.*").collect():
        n, hit, found = brute.contamination(r.text, items, 13)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, sorted(str(i) for i in found if i is not None) if None in found
                                                 else sorted(map(str, found)))
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        inside = [re.findall(brute.ALNUM, brute.lower(r.text[s["start"]:s["end"]])) for s in r.spans]
        assert sum(map(len, inside)) == hit


def test_licenses(spark):
    docs = ["Released under the MIT License. under the mit license", "Apache License, Version 2.0", "CC BY-NC-SA 4.0 and cc by nc",
            "mit freundlichen Grüßen", None, "SPDX-License-Identifier: MPL-2.0", "GNU General Public License, version 3"]
    got = {r.doc_id: r for r in find_licenses(table(spark, docs)).select("doc_id", "licenses.*").collect()}
    assert [(b.label, b.word) for b in got[0].base] == [("mit", 1), ("mit", 5)]
    assert [(b.label, b.word) for b in got[1].base] == [("apache-2", 0)]
    assert [b.word for b in got[2].base] == [0, 7]
    assert {f.label for f in got[2].found} == {"cc-by-nc-sa", "cc-by-nc"}
    assert got[3].score == 0 and got[4].n_words == 0
    assert [f.label for f in got[5].found] == ["mpl-2"] and got[5].score == 1.0
    assert [f.label for f in got[6].found] == ["gpl-3"]


def test_licenses_granted_without_the_word_license():
    find = license_finder()
    for name, label in {"MIT": "mit", "Expat": "mit", "X11": "mit", "ISC": "isc", "zlib": "zlib", "libpng": "libpng",
                        "PostgreSQL": "postgresql", "OpenSSL": "openssl", "MS-PL": "ms-pl", "MS-RL": "ms-rl"}.items():
        found = find(f"Tool. Released under {name}.")
        assert [f["label"] for f in found["found"]] == [label] and found["score"] == 0.95


def test_secrets(spark):
    # Made-up credentials; none opens anything.
    import zlib
    from moodgrid.llm.secrets import BASE62
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    crc, tail = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        tail = BASE62[digit] + tail
    docs = ["é PassWord = 'abc123' token: short", f"x ghp_{body}{tail} ghp_{body}{tail[:-1]}{'a' if tail[-1] != 'a' else 'b'}",
            "AKIA" + "Q" * 16 + " AKIA123 " + "0af" * 8, None, "secret=token=abcdef", "ſecret=abcdefgh"]
    got = {r[0]: [tuple(s) for s in r[1]] for r in find_secrets(table(spark, docs)).select("doc_id", "secrets").collect()}
    assert got[0] == [("assign", 2, 20)]
    assert got[1] == [("hosting_token", 2, 42)]
    assert got[2] == [("access", 0, 20), ("hex", 29, 53)]
    assert got[3] == [] and got[4] == [("assign", 0, 19)] and got[5] == []


def test_pseudonyms(spark):
    # Made-up personal data.
    card = "411111111111111" + luhn_digit("411111111111111")
    docs = [f"card {card}, mail jo.doe7@mail.example.com", f"again {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}",
            "not a card 4111111111111112", None, "born 1984-02-29 or 1983-02-29", "host 10.0.0.300 and 10.0.0.3"]
    got = {r.doc_id: r for r in pseudonymise(table(spark, docs), "key").select("doc_id", "pseudonyms.*").collect()}
    new = got[0].text[5:21]
    assert new != card and luhn_digit(new[:-1]) == new[-1] and re.sub(r"\D", "", got[1].text) == new
    assert re.fullmatch(r"card \d{16}, mail [a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com", got[0].text)
    assert got[2].text == docs[2] and got[3].text is None
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d or 1983-02-29", got[4].text) and len(got[4].found) == 1
    assert "10.0.0.300" in got[5].text and len(got[5].found) == 1
    assert all(sorted(Permuter("k").permute(i, n, "t") for i in range(n)) == list(range(n)) for n in (1, 2, 100, 1000))


def test_pseudonyms_beside_other_digits():
    # Made-up personal data.
    find, card, iban = pseudonymiser("key"), "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    new_card, new_iban = find(card)["text"], find(iban)["text"]
    assert new_card != card and new_iban != iban
    for text in ("{} 12/27", "{} 123", "2024 {}", "2024 {} 123", "7 {} 99 88", "{0} {0}", "no {}-123", "{} 1234 5678"):
        assert find(text.format(card))["text"] == text.format(new_card)
    for text in ("{} EUR", "{} FROM", "{} TO ME", "AB12 {}"):
        assert find(text.format(iban))["text"] == text.format(new_iban)
    both = find(f"+49 30 12 34 56 {card} 2027-12-31")
    assert [f["kind"] for f in both["found"]] == ["phone", "card", "date"] and new_card in both["text"]
    assert find("4111 1111 1111 1112")["found"] == []


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


SOUNDS = {"en": ["th", "ing", "er", "ow", "and"], "de": ["sch", "ung", "über", "ein", "cht"]}


def test_languages_despite_wrong_markup(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        truth = rng.choice(["en", "de"])
        declared = truth if i % 10 else ("de" if truth == "en" else "en")
        rows.append((i, made_up_language(rng, SOUNDS[truth], 40), declared, f"http://{truth}.example/{i}", truth, None))
    rows += [(400, None, "en", None, None, None), (401, "12 34", "de", "x", None, None)]
    found = identify_language(spark.createDataFrame(rows, SCHEMA), address="source").select("doc_id", "found", "language.*").collect()
    right = [r.language == r.found for r in found if r.doc_id < 400]
    assert sum(right) >= 0.98 * len(right)
    assert all(not r.accepted and r.language is None for r in found if r.doc_id >= 400)


def test_perplexity_on_held_out_text(spark):
    rng = random.Random(6)
    rows = [(i, made_up_language(rng, SOUNDS[lang], 50), lang, "s", None, None) for i in range(300) for lang in [("en", "de")[i % 2]]]
    rows += [(300 + i, "".join(rng.choices("%&#*qxzj |", k=200)), "en", "s", None, None) for i in range(50)]
    rows += [(350, None, None, None, None, None)]
    trusted = spark.range(200).withColumnRenamed("id", "doc_id")
    got = {r[0]: r[1] for r in classify_quality(spark.createDataFrame(rows, SCHEMA), trusted).select("doc_id", "quality.kept").collect()}
    assert sum(got[i] for i in range(200, 300)) >= 97 and not any(got[i] for i in range(300, 350)) and got[350]


def test_probabilities_add_up(spark):
    import numpy as np
    from moodgrid.llm.perplexity import kneser_ney, model_rows, sequence_counts, surprise_table
    rng = random.Random(7)
    texts = table(spark, [made_up_language(rng, SOUNDS["en"], 80) for _ in range(20)])
    bits = surprise_table(model_rows(kneser_ney(sequence_counts(texts, "text"))))
    total = np.exp2(-bits.astype(float)).reshape(-1, 64).sum(1)
    assert np.allclose(total, 1, atol=1e-3)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).filter("doc_id < 0")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    results = [near_duplicates(docs), remove_repeats(docs), judge_quality(docs), mark_contamination(docs, bench), find_licenses(docs),
               find_secrets(docs), pseudonymise(docs, "k"), identify_language(docs, address="source"),
               classify_quality(docs, docs.select("doc_id"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_null_ids(spark):
    docs = table(spark, ["same text here", "same text here", "x" * 60, "x" * 60], [1, 1, None, 7])
    groups = near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in groups] == [(None, 7), (1, 1), (1, 1), (7, 7)]
    left = remove_repeats(docs).select("doc_id", "n_removed").orderBy("doc_id").collect()
    assert [tuple(r) for r in left] == [(None, 60), (1, 0), (1, 0), (7, 0)]


def test_rows_with_one_id_keep_their_own_text(spark):
    rng = random.Random(11)
    shared, *own = (prose(rng, 30) for _ in range(6))
    texts = [shared, shared + own[0], own[1], own[2] + shared, own[3], own[4]]
    got = remove_repeats(table(spark, texts, [1, 2, 2, None, None, None])).select("n_bytes", "n_removed").collect()
    size = lambda t: len(t.encode())
    assert sorted(map(tuple, got)) == sorted((size(t), size(shared) if shared in t[1:] or t.startswith(shared + own[0]) else 0)
                                             for t in texts)


def test_regions_match_by_their_full_hash():
    import numpy as np
    import pyarrow as pa
    region = np.array([5 << 32 | 1, 5 << 32 | 2, 5 << 32 | 1])
    rows = pa.RecordBatch.from_pydict({
        "gram": np.full(3, 9), "region": region, "number": np.zeros(3, np.int32), "doc": np.array([1, 2, 3]),
        "part": np.zeros(3, np.int32), "known": np.zeros(3, bool)})
    (out,) = _compare_regions([rows])
    assert {d: g for d, g in zip(out["doc"].to_pylist(), out["gram"].to_pylist())} == {1: 9, 2: 9, 3: None}
