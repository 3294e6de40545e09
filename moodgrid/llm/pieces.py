"""SentencePiece encoding and decoding with a prefix table.

Byte-pair merging gives every prefix of a word exactly one last token: the
longest piece ending there that can follow the last token of the prefix before
it.  A pair of tokens can stand side by side if merging never joins across
their border.  The table of prefixes is shared by all words, so a new word
mostly costs its last token alone.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import scanner

SPACE = "▁"  # stands for a blank inside pieces
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CACHED_WORDS = 240_000  # prefixes included
CACHED_PAIRS = 150_000
LONG_WORD = 64  # characters; longer words have a table of their own
NEVER = float("inf")


class _Prefixes(dict):
    """Ids of words and prefixes met lately; others are encoded when asked for.

    A full half of the cache stays at hand while the other fills, so that
    frequent words are not encoded again."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS // 2:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceTable:
    """Vocabulary, merge order and word cache of one byte-pair piece model."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.begin, self.end = pieces.bos_id(), pieces.eos_id()
        self.bytes: list[bytes] = [b""] * size
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[value := int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([value])
            elif not pieces.is_control(i) and not pieces.is_unknown(i):
                self.ids[piece] = i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        # Earlier merges have higher scores; equal scores share a rank.
        self.rank = {p: -pieces.get_score(i) for p, i in self.ids.items()}
        self.split: dict[str, tuple[str, str]] = {}
        self.tokens: dict[int, str] = {}
        # Per last character, the characters that can precede it and the longest piece so far.
        self.endings: dict[str, tuple[dict, int]] = {}
        self.shorter = [-1] * size  # the longest other piece that a piece ends with
        self.lengths = [0] * size
        self.coded = [i.to_bytes(4, "little") for i in range(size)]
        self._index_pieces()
        self.pairs: dict[int, bool] = {}
        self.words = _Prefixes(self._word)
        self.split_words = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece reaches across, so that short words repeat.

        A word may start with blanks.  It ends before a blank, and letters and
        digits end before a mark or line break, unless the vocabulary has a
        piece that joins the last of them to it.
        """
        bodies = [piece.lstrip(SPACE) for piece in self.ids]
        if any(SPACE in body for body in bodies):
            return re.compile("(?s).+")
        if any("\n" in body for body in bodies):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        joined: dict[str, set[str]] = {mark: set() for mark in MARKS}
        for body in bodies:
            for a, b in zip(body, body[1:]):
                if b in joined and a.isalnum():
                    joined[b].add(a)
        free = "".join(re.escape(mark) for mark, before in joined.items() if not before)
        ends = [f"(?=[{free}{SPACE}\n]|$)"] + [
            f"(?={re.escape(mark)})(?<![{''.join(sorted(before))}])" for mark, before in joined.items() if before]
        return re.compile(f"{SPACE}*+(?:[^\\W_]++(?:{'|'.join(ends)})|[^{SPACE}\n]++)|{SPACE}+|\n+")

    def _index_pieces(self) -> None:
        """The last two parts merged into each piece, and the tree of pieces.

        A piece that merging splits otherwise can never be a token and is left
        out of both.
        """
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            if len(piece) > 1:
                parts = self._merge_all(piece)
                if parts is None:
                    continue
                self.split[piece] = parts
            self.tokens[i] = piece
            self.lengths[i] = len(piece)
            self._add_to_tree(piece, i)
        self.longest = max(self.lengths)

    def _edges(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one side (0: left) of a piece while it is merged, from
        its outermost character on, each with the rank of the merge that ends it."""
        chain = [(piece, NEVER)]
        while len(piece) > 1:
            next_rank, piece = self.rank[piece], self.split[piece][side]
            chain.append((piece, next_rank))
        return chain[::-1]

    def _add_to_tree(self, piece: str, i: int) -> None:
        """Pieces come by ascending length, so all that `piece` ends with are there."""
        before, longest = self.endings, -1
        for char in piece[:0:-1]:
            if char not in before:
                before[char] = ({}, longest)
            before, longest = before[char]
        self.shorter[i] = longest
        before[piece[0]] = ({}, i)

    def _merge_all(self, piece: str) -> tuple[str, str] | None:
        """The last two parts merged when `piece` stands alone; None if it stays split."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                return None
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def fits(self, first: int, second: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Both sides grow towards the border by their own merges, the earlier
        one first and the left one on a tie; a merge across the border wins
        when it comes before both.
        """
        if first not in self.tokens:  # bytes never merge
            return True
        a, b = self._edges(self.tokens[first], 1), self._edges(self.tokens[second], 0)
        i = j = 0
        while True:
            (left, left_next), (right, right_next) = a[i], b[j]
            across = self.rank.get(left + right, NEVER)
            apart = not (across < left_next and across <= right_next)
            if not apart or left_next == right_next == NEVER:
                break
            if left_next <= right_next:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[first * len(self.lengths) + second] = apart
        return apart

    def _last_piece(self, run: str) -> int:
        """The longest piece that `run` ends with; -1 after an unknown character."""
        before, i = self.endings, -1
        for char in run[:-self.longest - 1:-1]:
            if (step := before.get(char)) is None:
                break
            before, i = step
        return i

    def _bytes_of(self, char: str) -> bytes:
        """Ids of a character that is not in the vocabulary."""
        return array("I", [self.byte_ids[b] for b in char.encode("utf-8", "replace")]).tobytes()

    def _word(self, word: str) -> bytes:
        if len(word) > LONG_WORD:
            return self._long_word(word)
        i = self._last_piece(word)
        if i < 0:
            return (self.words[word[:-1]] if len(word) > 1 else b"") + self._bytes_of(word[-1])
        size, pairs = len(self.lengths), self.pairs
        while (length := self.lengths[i]) < len(word):
            ids = self.words[word[:-length]]
            first = int.from_bytes(ids[-4:], "little")
            fits = pairs.get(first * size + i)
            if self.fits(first, i) if fits is None else fits:
                return ids + self.coded[i]
            i = self.shorter[i]
        return self.coded[i]

    def _long_word(self, word: str) -> bytes:
        last = [-1] * (len(word) + 1)  # the last token of each prefix; -1 for none or bytes
        size, pairs = len(self.lengths), self.pairs
        for end in range(1, len(word) + 1):
            i = self._last_piece(word[max(0, end - self.longest):end])
            while i >= 0 and (first := last[end - self.lengths[i]]) >= 0:
                fits = pairs.get(first * size + i)
                if self.fits(first, i) if fits is None else fits:
                    break
                i = self.shorter[i]
            last[end] = i
        out, end = [], len(word)
        while end > 0:
            i = last[end]
            out.append(self.coded[i] if i >= 0 else self._bytes_of(word[end - 1]))
            end -= self.lengths[i] if i >= 0 else 1
        return b"".join(out[::-1])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, with begin and end ids."""
        out = [array("I", [self.begin]).tobytes()]
        if text:
            out += map(self.words.__getitem__, self.split_words.findall(SPACE + text.replace(" ", SPACE)))
        out.append(array("I", [self.end]).tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of ids; the blank that encoding puts before a text is dropped."""
        table = self.bytes
        out = b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return (out[1:] if out.startswith(b" ") else out).decode("utf-8", "replace")


def piece_encoder(model: bytes, keep_ids: bool):
    table = PieceTable(model)

    def encode(text: str) -> dict:
        ids = table.encode(text)
        back = table.decode(ids)
        return {"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                "decoded_sha256": hashlib.sha256(back.encode("utf-8", "replace")).hexdigest(),
                "ids": np.frombuffer(ids, "<u4").astype(np.int32) if keep_ids else None}

    return encode


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", out: str = "pieces",
                  keep_ids: bool = True) -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists) of token ids.

    Fields: n_tokens, begin and end ids included; ids (null unless
    `keep_ids`); ids_sha256 over the ids as little-endian 32-bit integers;
    decoded_sha256 over the text decoded again from the ids.  A null text is
    encoded like the empty one, which has the begin and end ids alone.

    The model file is read where this is called and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    result = "n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string"
    return docs.withColumn(out, scanner(piece_encoder, (model, keep_ids), result)(F.col(text)))
