"""Piece ids and decoded texts equal those of the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from moodgrid.llm import pieces
from moodgrid.llm.pieces import PieceTable, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "    ", "\n", "\t", "\r", "a", "e", "th", "in", "the", "ing", "▁", "é", "ß", "漢", "𝒳", "　", "0", "1", "!!", "...", ".",
         "==", "\0", "<s>", "</s>", "<0x41>", "http", "://", "İ", "word", "Word,"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def own():
    with open(MODEL, "rb") as file:
        return PieceTable(file.read())


def test_random_texts(library, own):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(20_000)]
    texts += [" " * n + tail for n in range(80) for tail in ("", "a", "the\n")]
    for text, want in zip(texts, library.encode(texts, add_bos=True, add_eos=True)):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want), text


def test_long_words(library, own):
    rng = random.Random(9)
    parts = [p for p in PARTS if " " not in p and p not in ("\n", "\t", "\r", "▁", "　", "\0")] + ["tion", "\u0e3f", "ꙮ"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(20, 120)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text


def test_words_are_encoded_once(own, monkeypatch):
    """A word at the end of a sentence is the same word, and a full cache keeps frequent words."""
    assert own.split_words.findall("▁the▁end.") == ["▁the", "▁end", "."]
    monkeypatch.setattr(pieces, "CACHED_WORDS", 200)
    words, asked = pieces._Prefixes(lambda word: asked.append(word) or b""), []
    for i in range(1000):
        words["often"], words[f"rare{i}"]
    assert asked.count("often") == 1 and len(words) + len(words.earlier) <= 200


def test_column(spark, library):
    rows = [(1, None, 5), (2, "", 5), (3, "Some text, twice. " * 3000, None)]
    got = {r.doc_id: r.pieces for r in encode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, text string, pieces int"), MODEL).collect()}
    assert got[1].ids == got[2].ids == [1, 2]
    assert got[3].ids == library.encode(rows[2][1], add_bos=True, add_eos=True) and got[3].n_tokens == len(got[3].ids)
