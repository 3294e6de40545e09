"""Secret scan: credentials left in document text.

One Aho-Corasick automaton finds the keywords that credentials start with;
each kind's regular expression is then tried only where its keyword stands.
Kinds that carry a checksum or an encoded header are reported only when it is
right.  Long hexadecimal strings have no keyword and are found by their run.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import scanner

FOUND = "array<struct<kind:string,start:bigint,end:bigint>>"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_RUN = re.compile(r"[0-9a-f]{24,}")


def _crc_tail(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the random part, in base 62."""
    body, tail = match["body"], match["sum"]
    value = 0
    for c in tail:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _token_header(match: re.Match) -> bool:
    """The first part decodes to a JSON object naming an algorithm."""
    part = match["head"]
    try:
        head = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(head, dict) and "alg" in head


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]  # lower case; every match starts with one
    pattern: re.Pattern
    valid: object  # match -> whether it is a secret


# In report order for equal starts.  The three kinds every scan reports come
# first ("hex", the third, has no keyword); the rest carry their own proof.
ASSIGN = Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    lambda m: len(m[1]) >= 6)
ACCESS = Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20)
MORE_KINDS = (
    Kind("hosting_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<sum>[A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_tail),
    Kind("signed_token", ("eyj",), re.compile(
        r"(?P<head>eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"), _token_header),
    Kind("private_key", ("-----begin ",), re.compile(
        r"-----BEGIN (?P<type>[A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END (?P=type)-----"), lambda m: True),
    Kind("chat_token", ("xoxb-", "xoxp-", "xoxa-", "xoxs-"), re.compile(
        r"xox[bpas]-[0-9]{8,}-[A-Za-z0-9-]{10,}"), lambda m: True),
    Kind("payment_key", ("sk_live_", "rk_live_"), re.compile(r"[sr]k_live_[A-Za-z0-9]{16,}"), lambda m: True),
    Kind("cloud_key", ("aiza",), re.compile(r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"), lambda m: True),
)
KINDS = (ASSIGN, ACCESS, *MORE_KINDS)
ORDER = {name: i for i, name in enumerate(["assign", "access", "hex", *(k.name for k in MORE_KINDS)])}


def secret_finder():
    """Scanner returning the secrets of a text by start and kind."""
    automaton = ahocorasick.Automaton()
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (i, len(word)))
    automaton.make_automaton()

    def find(text: str) -> list[dict]:
        spans = [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
        free = [0] * len(KINDS)
        # Lower-casing bytes touches A-Z only, so positions stay those of `text`.
        folded = text.encode("utf-8", "replace").lower().decode("utf-8", "replace")
        for end, (i, length) in automaton.iter(folded):
            start = end - length + 1
            if start >= free[i] and (match := KINDS[i].pattern.match(text, start)):
                free[i] = match.end()
                if KINDS[i].valid(match):
                    spans.append((KINDS[i].name, start, match.end()))
        spans.sort(key=lambda s: (s[1], ORDER[s[0]]))
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    return find


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """`docs` with an array column `out` (replaced if it exists) of secrets.

    Each has kind, start and end (code points, end exclusive), ordered by
    start and then kind; matches of one kind never overlap, different kinds
    may.  A null or empty text has none.
    """
    return docs.withColumn(out, scanner(secret_finder, (), FOUND)(F.col(text)))
