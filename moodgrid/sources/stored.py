"""Stored raw aggregates written by an earlier fetch, read back with a
declared schema, and checks of their consistency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from moodgrid.config import EMOTIONS, RAW_KEYS
from moodgrid.functions.scores import valid_score
from moodgrid.functions.time import epoch_micros, parse_utc_text

# Column order of parsed stored aggregates: keys, volume and sentiment, then
# every emotion mean, then every emotion sum.
STORED_COLUMNS = (["asset", "__time", "volume", "domain", "source_type", "sentiment"]
                  + [f"avg_emotion_{e}" for e in EMOTIONS] + [f"sum_emotion_{e}" for e in EMOTIONS])


def parse_stored(stored: DataFrame, period_s: int = 900) -> tuple[DataFrame, DataFrame]:
    """(rows that pass, quarantine with reason).

    The quarantine keeps every stored column, so its rows can be repaired and
    read again.  A row passes when its text time reads as UTC (zone offsets converted),
    lies on a bucket boundary and its volume is positive.  Reasons, first
    failing in this order: 'bad_time', 'off_grid', 'bad_volume'.
    """
    t = parse_utc_text(F.col("__time"))
    on_grid = F.pmod(epoch_micros(t), F.lit(period_s * 1_000_000)) == 0
    reason = (F.when(t.isNull(), "bad_time").when(~on_grid, "off_grid")
              .when(F.col("volume").isNull() | (F.col("volume") <= 0), "bad_volume"))
    tagged = stored.withColumn("_t", t).withColumn("_reason", reason)
    cols = []
    for c in STORED_COLUMNS:
        if c == "__time":
            cols.append(F.col("_t").alias("__time"))
        elif c == "asset":
            cols.append(F.col("asset").cast("string").alias("asset"))
        elif c in ("domain", "source_type"):
            cols.append(F.col(c))
        elif c == "volume":
            cols.append(F.col(c).cast("long"))
        elif c in stored.columns:
            cols.append(valid_score(F.col(c).cast("double")).alias(c) if c == "sentiment"
                        else F.col(c).cast("double"))
        else:
            cols.append(F.lit(None).cast("double").alias(c))
    ok = tagged.filter(F.col("_reason").isNull()).select(*cols)
    bad = tagged.filter(F.col("_reason").isNotNull()).select(*stored.columns, F.col("_reason").alias("reason"))
    return ok, bad


def consistency_problems(parsed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """'sum_mean_mismatch' rows (some emotion's mean x volume differs from
    its sum by more than `tolerance`) and one 'conflicting_copies' row per
    group stored as two or more distinct rows."""
    keys = list(RAW_KEYS)
    mism = reduce(lambda a, b: a | b, [
        F.coalesce(F.col(f"avg_emotion_{e}").isNotNull()
                   & (F.abs(F.col(f"avg_emotion_{e}") * F.col("volume") - F.col(f"sum_emotion_{e}")) > tolerance),
                   F.lit(False)) for e in EMOTIONS])
    mismatch = parsed.filter(mism).select(*keys, F.lit("sum_mean_mismatch").alias("problem"))
    distinct_rows = parsed.distinct()
    conflicts = (distinct_rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
                 .select(*keys, F.lit("conflicting_copies").alias("problem")))
    return mismatch.unionByName(conflicts)


def reconcile(response_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Groups present on one side only, or with different summed volume."""
    keys = list(RAW_KEYS)
    a = response_rows.groupBy(*keys).agg(F.sum("volume").alias("response_volume"))
    b = stored_rows.groupBy(*keys).agg(F.sum("volume").alias("stored_volume"))
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])
    j = a.join(b, cond, "full_outer")
    status = (F.when(b["asset"].isNull() & F.col("stored_volume").isNull(), "only_responses")
              .when(a["asset"].isNull() & F.col("response_volume").isNull(), "only_stored")
              .when(~F.col("response_volume").eqNullSafe(F.col("stored_volume")), "volume_differs"))
    out = j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                   F.col("response_volume").cast("long"), F.col("stored_volume").cast("long"),
                   status.alias("status"))
    return out.filter(F.col("status").isNotNull())


# Text values keep their blanks: domains padded with a space are distinct
# groups and must survive the round trip.
_CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_asset_csvs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Raw CSV files written per asset, read with a declared schema in one
    scan; the asset comes from the `asset=` partition folder.  A missing
    folder yields no rows with the full schema."""
    fields = [f for f in schema.fields if f.name != "asset"]
    full = T.StructType(fields + [T.StructField("asset", T.StringType())])
    try:
        df = (spark.read.schema(full).options(**_CSV_TEXT).option("enforceSchema", False)
              .option("pathGlobFilter", "*.csv").csv(folder))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_asset_csvs(df: DataFrame, folder: str) -> None:
    """One CSV folder per asset, with header, replacing only the assets
    present in `df`."""
    (df.repartitionByRange("asset", "__time").sortWithinPartitions("asset", "__time")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .options(**_CSV_TEXT).partitionBy("asset").csv(folder))


def asset_from_path(col: str = "_metadata.file_name") -> F.Column:
    """The asset named by a flat `<asset>.csv` file."""
    return F.regexp_extract(F.col(col), r"^(.*)\.csv$", 1)


def read_flat_asset_csvs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Raw CSV files stored flat as `<asset>.csv` (the original layout), read
    in one scan with a declared schema; the asset comes from the file name
    and is kept as text.  A missing folder yields no rows."""
    fields = [f for f in schema.fields if f.name != "asset"]
    try:
        df = (spark.read.schema(T.StructType(fields)).options(**_CSV_TEXT)
              .option("enforceSchema", False).option("pathGlobFilter", "*.csv").csv(folder))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    df = df.withColumn("asset", asset_from_path())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# --- DuckDB statements of what the stored-table jobs return ------------------------------

_PARSED_CTE = r"""t AS (
  SELECT *, regexp_extract(__time,
      '^\s*(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?\s*$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'fr', 'z']) AS p
  FROM fetched_buckets
), u AS (
  SELECT *,
    CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INTEGER) < 24 AND TRY_CAST(p.s AS INTEGER) < 60 THEN
      try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s,
                   '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CASE WHEN p.fr = '' THEN 0
                             ELSE TRY_CAST(substr(rpad(substr(p.fr, 2), 6, '0'), 1, 6) AS BIGINT) END)
      - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                             * (TRY_CAST(substr(replace(p.z, ':', ''), 2, 2) AS INTEGER) * 60
                                + TRY_CAST(substr(replace(p.z, ':', ''), 4, 2) AS INTEGER)) END)
    END AS t
  FROM t
), v AS (
  SELECT *, CASE WHEN t IS NULL THEN 'bad_time'
                 WHEN epoch_us(t) % 900000000 <> 0 THEN 'off_grid'
                 WHEN volume IS NULL OR volume <= 0 THEN 'bad_volume' END AS reason
  FROM u
)"""

PARSED_STORED_SQL = (f"WITH {_PARSED_CTE}\nSELECT CAST(asset AS VARCHAR) AS asset, CAST(t AS TIMESTAMP) AS __time, "
                     "volume, domain, source_type, CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, "
                     + ", ".join(f"avg_emotion_{e}" for e in EMOTIONS) + ", "
                     + ", ".join(f"sum_emotion_{e}" for e in EMOTIONS)
                     + " FROM v WHERE reason IS NULL")

STORED_CONSISTENCY_SQL = (
    f"WITH p AS ({PARSED_STORED_SQL})\n"
    "SELECT asset, __time, domain, source_type, 'sum_mean_mismatch' AS problem FROM p WHERE "
    + " OR ".join(f"coalesce(avg_emotion_{e} IS NOT NULL AND abs(avg_emotion_{e} * volume - sum_emotion_{e}) > 0.01, false)"
                  for e in EMOTIONS)
    + "\nUNION ALL\nSELECT asset, __time, domain, source_type, 'conflicting_copies' FROM "
      "(SELECT DISTINCT * FROM p) GROUP BY asset, __time, domain, source_type HAVING count(*) > 1")


def _reconcile_sql() -> str:
    from moodgrid.sources.responses import LOAD_RESPONSES_SQL
    return f"""WITH a AS (
  SELECT asset, __time, domain, source_type, sum(volume) AS response_volume
  FROM ({LOAD_RESPONSES_SQL}) GROUP BY ALL
), b AS (
  SELECT asset, __time, domain, source_type, sum(volume) AS stored_volume
  FROM ({PARSED_STORED_SQL}) GROUP BY ALL
), j AS (
  SELECT coalesce(a.asset, b.asset) AS asset, coalesce(a.__time, b.__time) AS __time,
         CASE WHEN a.asset IS NULL THEN b.domain ELSE a.domain END AS domain,
         CASE WHEN a.asset IS NULL THEN b.source_type ELSE a.source_type END AS source_type,
         CAST(response_volume AS BIGINT) AS response_volume, CAST(stored_volume AS BIGINT) AS stored_volume,
         CASE WHEN b.asset IS NULL THEN 'only_responses' WHEN a.asset IS NULL THEN 'only_stored'
              WHEN response_volume IS DISTINCT FROM stored_volume THEN 'volume_differs' END AS status
  FROM a FULL OUTER JOIN b ON a.asset = b.asset AND a.__time = b.__time
    AND a.domain IS NOT DISTINCT FROM b.domain AND a.source_type IS NOT DISTINCT FROM b.source_type
)
SELECT * FROM j WHERE status IS NOT NULL"""


# DuckDB statement of the groups that differ between saved responses and the
# stored table.
RECONCILE_SQL = _reconcile_sql()
