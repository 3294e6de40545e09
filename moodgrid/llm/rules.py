"""Quality rules as a short-circuit cascade, in DataFrame functions only.

Rules reject a document by simple counts over its text.  Once one rule has
rejected it, the rest need not run, so their order decides the cost: each
rule's running time and rejection rate are measured on a sample, and the rules
with the most rejections per second come first.  The order never changes the
verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


class Rule(NamedTuple):
    """`rejects` maps (text, number of words) to whether the text is bad."""
    name: str
    rejects: object


def _share(pattern: str, least: float):
    """Matches of `pattern` outnumber `least` per word."""
    return lambda text, n_words: F.regexp_count(text, F.lit(pattern)) > least * n_words


# Counts per word that ordinary prose stays far below.
RULES = (
    Rule("symbols", _share(SYMBOLS, 0.3)),
    Rule("shouting", _share(r"\b\p{Lu}{2,}\b", 0.5)),
    Rule("exclamations", _share(r"[!?]{2,}", 0.2)),
    Rule("ellipses", _share(r"\.\.\.|…", 0.3)),
    Rule("long_words", lambda text, n_words: F.length(text) > 40 * n_words),
    Rule("no_letters", lambda text, n_words: ~text.rlike(r"\p{L}")),
)


def _bind(value: Column, body) -> Column:
    """`body(value)` with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once, each counted once."""
    def repeated(ordered: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(ordered, i)["hash"] == e["hash"], F.lit(False))
        return F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1))

    marked = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    starts = F.sort_array(F.transform(_bind(F.sort_array(marked), repeated), lambda e: e["at"]))
    state = lambda n, end: F.struct(n.cast("bigint").alias("n"), end.cast("int").alias("end"))
    return F.aggregate(
        starts, state(F.lit(0), F.lit(0)),
        lambda s, at: state(s["n"] + at + WINDOW - F.greatest(s["end"], at), at + WINDOW), lambda s: s["n"])


def text_counts(docs: DataFrame, text: str, out: str) -> DataFrame:
    """`docs` with a struct column `out` of counts over each whole text."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    split = docs.withColumn(out, F.struct(
        F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[ \t-\r]+")).alias("words"),
        lines.alias("lines")))
    words = F.col(out)["words"]
    windows = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    counted = split.withColumn(out, F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size(F.col(out)["lines"]) - F.size(F.array_distinct(F.col(out)["lines"]))).cast("bigint")
        .alias("n_dup_lines"), windows.alias("windows")))
    found = F.col(out)["windows"]
    repeats = F.when(F.size(F.array_distinct(found)) < F.size(found), _covered(found)).otherwise(F.lit(0))
    return counted.withColumn(out, F.struct(
        *[F.col(out)[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
        repeats.cast("bigint").alias("n_repeat_words")))


def order_rules(docs: DataFrame, text: str, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """`rules` by rejections per second, measured on up to `sample_rows` texts."""
    path = new_run_dir(docs.sparkSession, "rules/sample")
    (docs.select(F.coalesce(text, F.lit("")).alias("text")).limit(sample_rows)
     .withColumn("n_words", F.regexp_count("text", F.lit(r"[^ \t-\r]+"))).write.parquet(path))
    sample = docs.sparkSession.read.parquet(path)
    gain = {}
    for rule in rules:
        test = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("n_words"))))
        test.first()  # compiles the rule
        began = time.perf_counter()
        rejected = test.first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def judge_quality(docs: DataFrame, text: str = "text", out: str = "rules", min_words: int = 20,
                  repeat_percent: int = 30, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists).

    Fields: n_words; word_chars, their characters; n_symbols; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words inside
    eight-word windows found more than once; base_failed, for texts under
    `min_words` or with over `repeat_percent` repeated words; kept, false if
    that or any rule rejects the text.  A null text counts as empty, which has
    no words and fails.
    """
    ordered = order_rules(docs, text, rules)
    counted = text_counts(docs, text, out)
    counts = F.col(out)
    failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > repeat_percent * counts["n_words"])
    verdict = F.when(failed, False)
    for rule in ordered:
        verdict = verdict.when(rule.rejects(F.col(text), counts["n_words"]), False)
    return counted.withColumn(out, counts.withField("base_failed", failed).withField("kept", verdict.otherwise(True)))
