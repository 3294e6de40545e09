"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that pass their kind's check are replaced by another valid
value of the same format: a keyed Feistel permutation of all values of that
format decides which.  Equal values therefore get equal pseudonyms in every
document, different values stay different, and only the key undoes it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import scanner

FOUND = "text string, found array<struct<kind:string,start:bigint,end:bigint>>"
ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

# One pass over the text finds every candidate; the branch says its kind.
CANDIDATES = re.compile(r"""
    (?<![0-9A-Za-z.+-])(?:
      (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]|\.[0-9])
    | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\3[0-9]{4})(?![0-9]|[./-][0-9])
    | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9]|-[0-9])
    | (?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![0-9A-Za-z]|[.-][0-9])
    )
    | (?<![0-9A-Za-z])(?P<phone>(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}
      | \+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5} | [0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![0-9A-Za-z])
""", re.X)
IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])")
# Cards as issuers print them; other digits may stand right before or after.
PRINTED_CARD = re.compile(r"""
    (?<![0-9A-Za-z.+])(?:
      (?=4|5[1-5]|2[2-7]|6)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}
    | 3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}
    )(?![0-9A-Za-z]|\.[0-9])
""", re.X)
MAIL_NAME = re.compile(r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+$")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")


class Permuter:
    """Keyed permutations of {0, ..., size - 1}, one for each size and kind."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def permute(self, value: int, size: int, kind: str) -> int:
        """Feistel rounds over the next even number of bits; results outside
        the range are permuted again until one falls inside, which keeps the
        mapping one-to-one."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        width = half // 8 + 1
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                mix = hashlib.blake2b(right.to_bytes(width, "big"), key=self.key, digest_size=width + 8,
                                      person=f"{kind}:{i}:{size % 10**6}".encode()[:16])
                left, right = right, left ^ int.from_bytes(mix.digest(), "big") & mask
            value = left << half | right
            if value < size:
                return value


def luhn_digit(payload: str) -> str:
    """Check digit that makes payload + digit a valid card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _refill(original: str, new: str) -> str:
    """`original` with its letters and digits replaced in turn by those of `new`."""
    chars = iter(new)
    return "".join(next(chars) if c.isalnum() else c for c in original)


def _ip(p: Permuter, text: str) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = p.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(p: Permuter, text: str) -> str | None:
    numbers = [int(x) for x in re.split("[-./]", text)]
    year_first = text[4] == "-" if len(text) > 4 else False
    year, month, day = numbers if year_first else numbers[::-1]
    swapped = not year_first and month > 12  # month before day
    try:
        date = datetime.date(year, *((day, month) if swapped else (month, day)))
    except ValueError:
        return None
    if not 0 <= date.toordinal() - FIRST_DAY < DAYS:
        return None
    new = datetime.date.fromordinal(FIRST_DAY + p.permute(date.toordinal() - FIRST_DAY, DAYS, "date"))
    if year_first:
        return new.isoformat()
    first, second = (new.month, new.day) if swapped else (new.day, new.month)
    return f"{first:02}{text[-5]}{second:02}{text[-5]}{new.year}"


def _ssn(p: Permuter, text: str) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    while True:
        digits = f"{p.permute(int(digits), 10**9, 'ssn'):09}"
        if valid(digits):
            return _refill(text, digits)


def _card(p: Permuter, text: str) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = f"{p.permute(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}}"
    return _refill(text, payload + luhn_digit(payload))


def _phone(p: Permuter, text: str) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country = re.match(r"\+([0-9]{1,3})(?=[^0-9])", text)  # stays, if it is set apart
    keep = len(country[1]) if country else 0
    rest = digits[keep:]
    return _refill(text, digits[:keep] + f"{p.permute(int(rest), 10 ** len(rest), 'phone'):0{len(rest)}}")


def _iban(p: Permuter, text: str) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain[4:] + plain[:4]) != 1:
        return None
    body = _same_classes(p, plain[4:], "iban")
    return _refill(text, f"{plain[:2]}{98 - _iban_rest(body + plain[:2] + '00'):02}{body}")


def _same_classes(p: Permuter, text: str, kind: str) -> str:
    """Digits become digits, and letters become letters of the same case."""
    sets = [s for c in text for s in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in s]
    value, size = 0, 1
    for c, s in zip((c for c in text if c.isascii() and c.isalnum()), sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = p.permute(value, size, kind)
    new = []
    for s in reversed(sets):
        value, place = divmod(value, len(s))
        new.append(s[place])
    return _refill(text, "".join(reversed(new)))


def _mail(p: Permuter, text: str) -> str:
    name_and_host, _, top = text.rpartition(".")
    return f"{_same_classes(p, name_and_host, 'mail')}.{top}"


MAKERS = {"ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone, "iban": _iban, "mail": _mail}


def pseudonymiser(key: str):
    """Scanner returning the text with pseudonyms and where they stand in it."""
    permuter = Permuter(key)

    @lru_cache(maxsize=100_000)
    def replacement(kind: str, value: str) -> str | None:
        return MAKERS[kind](permuter, value)

    def mails(text: str):
        at = text.find("@")
        while at >= 0:
            name, host = MAIL_NAME.search(text, max(0, at - 64), at), MAIL_HOST.match(text, at + 1)
            if name and host:
                yield name.start(), host.end(), "mail", replacement("mail", text[name.start():host.end()])
            at = text.find("@", at + 1)

    def valid(pattern: re.Pattern, text: str, at: int, end: int, kind: str | None = None):
        """Candidates between two places that pass their check.  Of a card or
        bank account the longest valid part that starts with it and ends with
        a group counts; without one the search goes on after the first group."""
        while m := pattern.search(text, at, end):
            found, start = kind or m.lastgroup, m.start()
            stops = [m.end()]
            if found in ("card", "iban"):
                stops += [start + i for i, c in reversed([*enumerate(m[0])]) if c in " -"]
            for stop in stops:
                new = replacement(found, text[start:stop]) if stop - start > 12 or len(stops) == 1 else None
                if new is not None:
                    yield start, stop, found, new
                    break
            at = stop if new is not None else stops[-1]

    def between(spans: list[tuple], text: str, pattern: re.Pattern, kind: str | None = None) -> list[tuple]:
        """`spans` and the valid candidates in the text that they leave."""
        edges = [0, *(x for s in spans for x in s[:2]), len(text)]
        return sorted([*spans, *(s for i in range(0, len(edges), 2) for s in valid(pattern, text, *edges[i:i + 2], kind))])

    def find(text: str) -> dict:
        spans, done = [], 0
        for span in sorted([*mails(text), *valid(IBAN, text, 0, len(text), "iban")], key=lambda s: (s[0], -s[1])):
            if span[0] >= done:
                spans.append(span)
                done = span[1]
        spans = between(between(spans, text, PRINTED_CARD, "card"), text, CANDIDATES)
        parts, found, done, length = [], [], 0, 0
        for start, end, kind, new in spans:
            length += start - done
            parts += [text[done:start], new]
            found.append({"kind": kind, "start": length, "end": length + len(new)})
            length += len(new)
            done = end
        return {"text": "".join(parts) + text[done:], "found": found}

    return find


def pseudonymise(docs: DataFrame, key: str, text: str = "text", out: str = "pseudonyms") -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists).

    Fields: text, with a pseudonym for every e-mail address, payment card,
    phone, bank account, social security and IP number and every date that is
    valid; found, the kind and the place of each in the new text, in order.
    Where valid ones overlap, mail addresses and bank accounts come before cards
    in their printed form and those before the rest; then the first and longest
    counts.  Numbers that fail their check stay.  A null text stays null and has none.
    """
    found = scanner(pseudonymiser, (key,), FOUND)(F.col(text))
    return docs.withColumn(out, found).withColumn(
        out, F.col(out).withField("text", F.when(F.col(text).isNotNull(), F.col(out)["text"])))
