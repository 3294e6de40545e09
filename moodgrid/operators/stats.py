"""Exact distribution statistics computed from value counts.

`value_counts` collapses repeated values first, with an ordinary hash
aggregate that Spark combines map-side; the statistics then read one row per
distinct value.  Quantiles use linear interpolation: the p-quantile lies at
position p x (n - 1) of the ascending values counted from 0, and is found from
running counts, so no group's values are ever held in memory together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """(keys..., value, cnt) for the non-NULL values of each group."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value"))
            .agg(F.count("*").alias("cnt")))


def _quantile(p: float) -> tuple[Column, Column]:
    """Aggregates picking the values at the two ranks around position
    p x (n - 1)."""
    k = F.lit(p) * (F.col("_n") - 1)
    i = F.floor(k)
    j = F.ceil(k)
    return _value_at_rank(i), _value_at_rank(j)


def _value_at_rank(r: Column) -> Column:
    """The distinct value whose run of ranks [_lo, _hi) holds rank r."""
    return F.max(F.when((F.col("_lo") <= r) & (r < F.col("_hi")), F.col("value")))


def distribution(counts: DataFrame, keys: list[str], quantiles: tuple[float, ...] = ()) -> DataFrame:
    """Per group: n, mean, sd (sample; NULL when n = 1), min, max, zeros and
    the requested quantiles as q0, q1, ...  `counts` is (keys..., value, cnt)."""
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("cnt").over(whole)
    c = counts.select(
        *keys, "value", "cnt", F.sum("cnt").over(running).alias("_hi"), n.alias("_n"),
        (F.sum(F.col("value") * F.col("cnt")).over(whole) / n).alias("_mean"))
    c = c.withColumn("_lo", F.col("_hi") - F.col("cnt"))
    aggs = [F.first("_n").alias("n"), F.first("_mean").alias("mean"),
            F.sum(F.col("cnt") * (F.col("value") - F.col("_mean")) ** 2).alias("_ss"),
            F.min("value").alias("min"), F.max("value").alias("max"),
            F.sum(F.when(F.col("value") == 0, F.col("cnt")).otherwise(0)).alias("zeros")]
    for q, p in enumerate(quantiles):
        lo_v, hi_v = _quantile(p)
        aggs += [lo_v.alias(f"_q{q}a"), hi_v.alias(f"_q{q}b"),
                 F.first(F.lit(p) * (F.col("_n") - 1) - F.floor(F.lit(p) * (F.col("_n") - 1))).alias(f"_q{q}f")]
    g = c.groupBy(*keys).agg(*aggs)
    qs = [(F.col(f"_q{q}a") + (F.col(f"_q{q}b") - F.col(f"_q{q}a")) * F.col(f"_q{q}f")).alias(f"q{q}")
          for q in range(len(quantiles))]
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return g.select(*keys, F.col("n").cast("long").alias("n"), "mean", sd.alias("sd"), "min", "max",
                    F.col("zeros").cast("long").alias("zeros"), *qs)


def _log_bin(v: Column, per_octave: int) -> Column:
    """Monotone bin number of a value: sign times the position on a
    logarithmic scale with `per_octave` bins per doubling."""
    mag = F.floor(F.log2(F.abs(v) + 1) * per_octave)
    return F.when(v < 0, -mag - 1).otherwise(mag).cast("long")


def exact_quantile(df: DataFrame, keys: list[str], value: str, p: float,
                   per_octave: int = 16) -> DataFrame:
    """(keys..., q): the exact p-quantile of `value` per group, with linear
    interpolation at position p x (n - 1), without buffering any group.

    A first pass counts values per logarithmic bin; running counts over the
    bins (a few hundred per group) locate the bins holding the two ranks
    around the position; only the rows of those bins are then ranked.
    """
    v = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    v = v.withColumn("_bin", _log_bin(F.col("_v"), per_octave))
    bins = v.groupBy(*keys, "_bin").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_bin")
    bins = bins.select(*keys, "_bin", "_c",
                       (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_lo"),
                       F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    pos = F.lit(p) * (F.col("_n") - 1)
    targets = bins.select(*keys, "_bin", "_lo", F.floor(pos).alias("_i"), F.ceil(pos).alias("_j"),
                          (pos - F.floor(pos)).alias("_f"), "_c")
    targets = targets.filter(((F.col("_i") >= F.col("_lo")) & (F.col("_i") < F.col("_lo") + F.col("_c")))
                             | ((F.col("_j") >= F.col("_lo")) & (F.col("_j") < F.col("_lo") + F.col("_c"))))
    picked = v.join(targets.drop("_c"), [*keys, "_bin"])
    rk = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy("_v")) - 1 + F.col("_lo")
    ranked = picked.withColumn("_r", rk)
    g = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_r") == F.col("_i"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_r") == F.col("_j"), F.col("_v"))).alias("_b"),
        F.first("_f").alias("_f"))
    return g.select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f")).alias("q"))
