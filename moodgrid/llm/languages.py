"""Language identification by fusing several kinds of evidence.

Bayes' rule combines, for every document:

- the likelihood of its letters under each language's trigram counts;
- the language its markup declares, which is right most of the time;
- the language its address suffix suggests (a country code);
- a prior for its host, smoothed towards the prior of the host's suffix, which
  is smoothed towards the whole collection's.

Trigram counts and priors are grouped aggregations over all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import byte_blocks, free_name
from moodgrid.session import new_run_dir

SLOTS = 1 << 16
# Letters fold to lower case; other ASCII bytes separate words.
LETTER_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                         for b in range(256)], np.uint32)
# Main language of country-code suffixes with a clear majority language.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "li": "de", "fr": "fr", "mc": "fr", "es": "es", "mx": "es", "ar": "es", "cl": "es",
    "pe": "es", "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt",
    "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "kr": "ko", "cn": "zh", "se": "sv", "dk": "da", "no": "no",
    "fi": "fi", "cz": "cs", "gr": "el", "tr": "tr", "ua": "uk",
}


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """Table slot of the trigram starting at each byte but the last two.

    Slot 0 is kept for trigrams without evidence: those starting with a blank
    pair or holding only blanks.
    """
    b = LETTER_BYTES[data]
    slots = (b[:-2] * 40503 + b[1:-1] * 977 + b[2:] * 31) & (SLOTS - 1)
    slots[(b[:-2] == 32) & (b[1:-1] == 32) | (b[1:-1] == 32) & (b[2:] == 32)] = 0
    return slots


def language_tag(declared: Column) -> Column:
    """Primary subtag of a declared language ("en-GB" is "en"); null if malformed."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,3})([-_].*)?$", 1), F.lit(""))


def host_of(address: Column) -> Column:
    """Host of a web address, or the text itself if it is no address."""
    text = F.lower(F.trim(address))
    return F.coalesce(F.regexp_extract(text, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """Last label of a host with dots; empty for a plain name."""
    return F.regexp_extract(host, r"\.([a-z]+)\.?$", 1)


def trigram_counts(docs: DataFrame, language: Column, text: str) -> DataFrame:
    """(language, slot, n) over all documents with a language."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            row = 0
            for data, offsets in byte_blocks(batch.column(1)):
                rows = len(offsets) - 1
                slots = trigram_slots(data) if len(data) > 2 else np.zeros(0, np.uint32)
                owner = np.repeat(np.arange(rows), np.diff(offsets))[:len(slots)]
                for name in set(names[row:row + rows]):
                    mine = slots[(names[row:row + rows] == name)[owner]]
                    totals[name] = totals.get(name, 0) + np.bincount(mine, minlength=SLOTS)
                row += rows
        for name, n in totals.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"language": [name] * len(slot), "slot": slot.astype(np.int32),
                                              "n": n[slot].astype(np.int64)})

    rows = docs.select(language.alias("language"), F.col(text).alias("text")).filter("language is not null")
    return (rows.mapInArrow(count, "language string, slot int, n bigint")
            .groupBy("language", "slot").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Languages and the log-likelihood of every trigram slot under each."""

    def __init__(self, counts: DataFrame, min_share: float, smoothing: float = 100.0):
        totals = {r[0]: r[1] for r in counts.groupBy("language").agg(F.sum("n")).collect()}
        least = min_share * sum(totals.values())
        self.names = sorted(name for name, n in totals.items() if n >= least)
        table = np.zeros((SLOTS, len(self.names)))
        place = {name: i for i, name in enumerate(self.names)}
        for name, slot, n in counts.filter(F.col("language").isin(self.names)).toLocalIterator():
            table[slot, place[name]] = n
        table[0] = 0
        pooled = (table.sum(1, keepdims=True) + 0.01) / (table.sum() + 0.01 * SLOTS)
        table = np.log((table + smoothing * pooled) / (table.sum(0) + smoothing))
        table[0] = 0
        self.table = table.astype(np.float32)

    def evidence(self, text: Column, trigrams: int) -> Column:
        """Log-likelihood per language, as if a text held at most `trigrams`
        trigrams: neighbouring ones are not independent.  Null without letters."""
        table, width = self.table, len(self.names)

        def score(texts: pa.Array) -> pa.Array:
            parts = []
            for data, offsets in byte_blocks(texts):
                slots = np.append(trigram_slots(data), [0, 0]) if len(data) > 2 else np.zeros(len(data), np.uint32)
                inside = np.flatnonzero(np.diff(offsets))
                for i in (1, 2):  # trigrams must not reach into the next text
                    slots[np.maximum(offsets[1:][inside] - i, offsets[:-1][inside])] = 0
                sums, used = np.zeros((len(offsets) - 1, width)), np.zeros(len(offsets) - 1)
                if len(inside):
                    sums[inside] = np.add.reduceat(table[slots], offsets[:-1][inside], axis=0, dtype=np.float64)
                    used[inside] = np.add.reduceat(slots > 0, offsets[:-1][inside], dtype=np.int64)
                parts.append(sums * np.minimum(1, trigrams / np.maximum(used, 1))[:, None])
                parts[-1][used == 0] = np.nan
            sums = np.concatenate(parts) if parts else np.zeros((0, width))
            ends = np.arange(len(sums) + 1, dtype=np.int32) * width
            return pa.ListArray.from_arrays(ends, sums.ravel())

        return F.arrow_udf(score, "array<double>")(text)


def identify_language(docs: DataFrame, text: str = "text", declared: str | None = "lang",
                      address: str | None = "url", out: str = "language", min_probability: float = 0.5,
                      declared_trust: float = 0.9, suffix_trust: float = 0.6, host_weight: float = 20.0,
                      trigrams: int = 60, min_share: float = 0.005) -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists).

    Fields: language, the most probable one; probability; accepted, false for
    texts without letters (null language) and below `min_probability`.

    Languages are those declared on at least `min_share` of the text, so the
    model holds 1 / `min_share` of them at most.  `host_weight` is the number
    of documents after which a host's own counts outweigh its suffix's.
    Missing or malformed declarations and addresses are no evidence; `declared`
    and `address` may be None.  Without any declared language nothing is
    accepted.
    """
    tag = language_tag(F.col(declared)) if declared else F.lit(None).cast("string")
    host = host_of(F.col(address)) if address else F.lit("")
    counts = _stored(trigram_counts(docs, tag, text), "trigrams")
    model = LanguageModel(counts, min_share)
    names = model.names
    if not names:
        return docs.withColumn(out, F.struct(
            F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
            F.lit(False).alias("accepted")))

    hosts = _stored(_host_priors(docs.select(host.alias("_host"), model.evidence(F.col(text), trigrams).alias("e")),
                                 len(names), host_weight), "host-priors")
    host_name, prior = free_name(docs, "_host"), free_name(docs, "_prior")
    hosts = hosts.select(F.col("_host").alias(host_name), F.col("_prior").alias(prior))
    flat = F.array(*[F.lit(1.0 / len(names))] * len(names))
    trusted = lambda name, trust: F.when(name.isin(names), F.array(*[
        F.when(name == n, trust).otherwise((1 - trust) / max(1, len(names) - 1)) for n in names])).otherwise(flat)
    suffixes = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    scored = (docs.withColumn(out, F.struct(
                  host.alias("host"), model.evidence(F.col(text), trigrams).alias("text"),
                  trusted(tag, declared_trust).alias("declared"),
                  trusted(suffixes[suffix_of(host)], suffix_trust).alias("suffix")))
              .join(hosts, F.col(out)["host"] == hosts[host_name], "left"))
    parts = F.arrays_zip(F.col(out)["text"].alias("t"), F.col(out)["declared"].alias("d"),
                         F.col(out)["suffix"].alias("s"), F.coalesce(prior, flat).alias("p"))
    logs = F.transform(parts, lambda x: x["t"] + F.log(x["d"]) + F.log(x["s"]) + F.log(x["p"]))
    result = F.transform(F.array(logs), lambda v: F.struct(
        F.element_at(F.array(*map(F.lit, names)), F.array_position(v, F.array_max(v)).cast("int")).alias("language"),
        (1 / F.aggregate(v, F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max(v)))).alias("probability")))[0]
    known = ~F.isnan(F.col(out)["text"][0])
    return (scored.withColumn(out, F.when(known, result))
            .withColumn(out, F.struct(
                F.col(out)["language"].alias("language"),
                F.coalesce(F.col(out)["probability"], F.lit(0.0)).alias("probability"),
                F.coalesce(F.col(out)["probability"] >= min_probability, F.lit(False)).alias("accepted")))
            .select(*docs.columns, *([] if out in docs.columns else [out])))


def _host_priors(docs: DataFrame, width: int, weight: float) -> DataFrame:
    """(_host, _prior): shares of languages per host by text alone, smoothed
    towards the shares of the host's suffix and those towards all documents'."""
    best = F.array_position("e", F.array_max("e"))
    per_host = (docs.filter(~F.isnan(F.col("e")[0])).groupBy("_host")
                .agg(*[F.count_if(best == i + 1).cast("double").alias(f"n{i}") for i in range(width)])
                .withColumn("_suffix", suffix_of(F.col("_host"))))
    per_host = _stored(per_host, "host-languages")
    n = [F.sum(f"n{i}").alias(f"n{i}") for i in range(width)]
    total = per_host.agg(*n).first()
    everywhere = [(x or 0) / max(1.0, sum(y or 0 for y in total)) for x in total]

    def smoothed(above: list[Column]) -> list[Column]:
        seen = sum((F.col(f"n{i}") for i in range(width)), F.lit(0.0))
        return [(F.col(f"n{i}") + weight * above[i]) / (seen + weight) for i in range(width)]

    # A floor keeps a language unseen so far possible.
    top = [F.lit(0.99 * share + 0.01 / width) for share in everywhere]
    suffixes = per_host.groupBy("_suffix").agg(*n).select("_suffix", F.array(*smoothed(top)).alias("_above"))
    joined = per_host.join(suffixes, "_suffix")
    return joined.select("_host", F.array(*smoothed([F.col("_above")[i] for i in range(width)])).alias("_prior"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back, so that later plans
    know its size and never compute it again."""
    path = new_run_dir(df.sparkSession, f"language/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
