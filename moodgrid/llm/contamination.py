"""Benchmark decontamination: find test questions and answers inside documents.

Every benchmark item is normalised to words and cut into windows of
consecutive words; an item shorter than a window is one window.  One
Aho-Corasick automaton holds all windows and reads each document once.  Hits
are mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import WORD_BYTES, fold_words, scanner
from moodgrid.session import cut_lineage

FOUND = ("n_words bigint, runs array<struct<first:bigint,last:bigint>>, items array<string>, "
         "spans array<struct<start:bigint,end:bigint>>")


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, window: int,
                 block_bytes: int) -> Iterator[tuple]:
    """Distinct windows with the items that hold them, in blocks of bounded size."""
    windows: dict[bytes, set[str]] = {}
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator()
    for item, body in rows:
        words = fold_words(body or "")
        for i in range(max(1, len(words) - window + 1) if words else 0):
            key = b" ".join(words[i:i + window])
            size += len(key) if key not in windows else 0
            windows.setdefault(key, set()).update([item] if item is not None else [])
        if size > block_bytes:
            yield tuple((k, tuple(sorted(v))) for k, v in windows.items())
            windows, size = {}, 0
    if windows:
        yield tuple((k, tuple(sorted(v))) for k, v in windows.items())


def _word_starts(folded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a folded text start and end."""
    solid = np.frombuffer(b" " + folded + b" ", np.uint8) != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of inclusive ranges, as sorted ranges that do not overlap."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def window_finder(windows: tuple):
    """Scanner reporting the word runs and items found in a text."""
    automaton = ahocorasick.Automaton()
    for key, items in windows:
        automaton.add_word(f" {key.decode('latin-1')} ", (key.count(b" ") + 1, items))
    if windows:
        automaton.make_automaton()

    def find(text: str) -> dict:
        raw = text.encode("utf-8", "replace")
        folded = raw.translate(WORD_BYTES)
        words = folded.split()
        line = b" " + b" ".join(words) + b" "
        hits = list(automaton.iter(line.decode("latin-1"))) if words and windows else []
        if not hits:
            return {"n_words": len(words), "runs": [], "items": [], "spans": []}
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        ends = np.searchsorted(blanks, [end for end, _ in hits])
        runs = merged([(int(e) - n, int(e) - 1) for e, (_, (n, _)) in zip(ends, hits)])
        items = sorted(set().union(*(found for _, (_, found) in hits)))
        start, stop = _word_starts(folded)
        chars = lambda byte: len(raw[:byte].decode("utf-8", "replace"))
        return {"n_words": len(words), "items": items,
                "runs": [{"first": a, "last": b} for a, b in runs],
                "spans": [{"start": chars(start[a]), "end": chars(stop[b])} for a, b in runs]}

    return find


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 13, words_per_hit: int = 20,
                       out: str = "contamination", block_bytes: int = 64 << 20) -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists).

    Fields: n_words; n_hit, the words inside any occurrence of a window; items,
    the ids found (sorted as text); spans, character ranges of the original
    text; contaminated, when at least one word in `words_per_hit` is hit.

    A null text has no words.  A null item id hits words but names no item;
    items without words match nothing.  An empty benchmark marks nothing.  A
    benchmark above `block_bytes` of windows is searched in several passes,
    each with an automaton of bounded size; that many passes cut the lineage.
    """
    found = None
    for windows in _item_blocks(benchmark, item_id, item_text, window, block_bytes):
        if found is not None:
            docs = cut_lineage(docs.withColumn(out, found))
        new = scanner(window_finder, (windows,), FOUND)(F.col(text))
        found = new if found is None else _both(F.col(out), new)
    if found is None:
        found = scanner(window_finder, ((),), FOUND)(F.col(text))
    docs = docs.withColumn(out, found)
    runs = F.col(out)["runs"]
    n_hit = F.aggregate(runs, F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return docs.withColumn(out, F.struct(
        F.col(out)["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.col(out)["items"].alias("items"), F.col(out)["spans"].alias("spans"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col(out)["n_words"])).alias("contaminated")))


def _both(old, new):
    """Findings of two passes over the same text as one."""
    def union(name: str, first: str, last: str):
        ranges = F.array_sort(F.concat(old[name], new[name]))
        grow = lambda done, r: F.when(
            (F.size(done) > 0) & (r[first] <= F.element_at(done, -1)[last]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)[first].alias(first),
                F.greatest(F.element_at(done, -1)[last], r[last]).alias(last))))
        ).otherwise(F.concat(done, F.array(r)))
        empty = F.array().cast(f"array<struct<{first}:bigint,{last}:bigint>>")
        return F.aggregate(ranges, empty, grow).alias(name)

    return F.struct(new["n_words"].alias("n_words"), union("runs", "first", "last"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"),
                    union("spans", "start", "end"))
