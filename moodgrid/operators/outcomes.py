"""What prices did after posts: lookups of the latest price at a time, and the
studies built on them.

The price at a time is the latest clean tick at or before it; of ticks at the
same moment the highest counts.  A return needs a price at its start, and its
end must not lie after the token's last tick.  Prices on a regular time grid
come from one aggregation over the ticks, so studies on grid times are plain
equi-joins.  Only lookups at arbitrary times look at single ticks, and then
only at those of the same quarter hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgrid.config import EMOTION_COLUMNS, EMOTIONS, HISTORY_START
from moodgrid.functions.scores import valid_score
from moodgrid.functions.time import epoch_micros, from_epoch_micros, period_seconds, time_floor
from moodgrid.operators.analytics import bucket_counts, bucket_spikes
from moodgrid.operators.prices import CLEAN_TICKS_SQL
from moodgrid.operators.matching import MATCHED_POSTS_SQL_CTE
from moodgrid.operators.timeseries import bucket_grid
from moodgrid.session import checked_broadcast, cut_lineage

SLOT = "15 minutes"
HOUR_US = 3600 * 1_000_000


def _up(us: Column, step: int) -> Column:
    """The first multiple of `step` at or after a time."""
    return us + F.pmod(-us, F.lit(step))


def grid_prices(clean: DataFrame, period: str = SLOT) -> DataFrame:
    """(token, __time, price) at every boundary of `period` between a token's
    first and last tick."""
    step = period_seconds(period) * 1_000_000
    us = epoch_micros("__time")
    last = clean.groupBy("token", _up(us, step).alias("_b")).agg(F.max(F.struct(us.alias("us"), "value")).alias("_last"))
    by_token = Window.partitionBy("token")
    until = F.coalesce(F.lead("_b").over(by_token.orderBy("_b")) - step, F.col("_b"))
    runs = last.select("token", "_b", "_last", until.alias("_until"), F.max("_last.us").over(by_token).alias("_end"))
    return (runs.select("token", "_last", "_end", F.explode(F.sequence("_b", "_until", F.lit(step))).alias("_b"))
            .filter("_b <= _end").select("token", from_epoch_micros(F.col("_b")).alias("__time"), F.col("_last.value").alias("price")))


def grid_returns(prices: DataFrame, hours: int) -> DataFrame:
    """(token, __time, ratio): the price `hours` later over the price at each grid time."""
    later = prices.select("token", F.timestamp_add("HOUR", F.lit(-hours), F.col("__time")).alias("__time"), F.col("price").alias("_later"))
    return prices.join(later, ["token", "__time"]).select("token", "__time", (F.col("_later") / F.col("price")).alias("ratio"))


def prices_at(rows: DataFrame, clean: DataFrame, grid: DataFrame, at: str, out: str) -> DataFrame:
    """`rows` (with a `token`) and the price at the time in column `at`.

    Ticks and rows meet in quarter hours; where none of the slot's ticks is early
    enough, the price at its start counts."""
    ticks = clean.select("token", F.col("__time").alias("_at"), F.col("value").alias("_value"), F.lit(0).alias("_kind"))
    both = rows.withColumns({"_at": F.col(at), "_kind": F.lit(1)}).unionByName(ticks, allowMissingColumns=True)
    slot = time_floor("_at", SLOT)
    past = Window.partitionBy("token", "_slot").orderBy("_at", "_kind", "_value").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_slot", slot).withColumn("_seen", F.last("_value", ignorenulls=True).over(past)).filter("_kind = 1")
    start = grid.select("token", F.col("__time").alias("_slot"), F.col("price").alias("_start"))
    return found.join(start, ["token", "_slot"], "left").select(*rows.columns, F.coalesce("_seen", "_start").alias(out))


def asset_tokens(catalog: DataFrame) -> DataFrame:
    """(asset, token) of assets that have a price, broadcast while they are few."""
    return checked_broadcast(catalog.filter("price_token is not null").select("asset", F.col("price_token").alias("token")))


def returns_after_spikes(m: DataFrame, catalog: DataFrame, clean: DataFrame, horizons: tuple[int, ...] = (1, 4, 24)) -> DataFrame:
    """Mean log return after an asset's volume spikes and after all its buckets."""
    counts = cut_lineage(bucket_counts(m))
    spans = counts.groupBy("asset").agg(F.min("__time").alias("lo"), F.max("__time").alias("hi"))
    spikes = bucket_spikes(counts).select("asset", "__time", F.lit(True).alias("spike"))
    tokens = asset_tokens(catalog)
    ends = (bucket_grid(spans, SLOT).join(spikes, ["asset", "__time"], "left").join(tokens, "asset")
            .withColumn("__time", F.timestamp_add("MINUTE", F.lit(15), F.col("__time"))))
    grid = cut_lineage(grid_prices(clean))
    returns = None
    for hours in horizons:
        one = grid_returns(grid, hours).withColumn("horizon_hours", F.lit(hours))
        returns = one if returns is None else returns.unionByName(one)
    change = F.ln("ratio")
    found = ends.join(returns, ["token", "__time"]).groupBy("asset", "horizon_hours").agg(
        F.count("spike").alias("spikes"), F.avg(F.when(F.col("spike"), change)).alias("spike_return"),
        F.count("*").alias("buckets"), F.avg(change).alias("usual_return"))
    every = tokens.select("asset", F.explode(F.array(*map(F.lit, horizons))).alias("horizon_hours"))
    return every.join(found, ["asset", "horizon_hours"], "left").select(
        "asset", "horizon_hours", F.coalesce("spikes", F.lit(0)).alias("spikes"), "spike_return",
        F.coalesce("buckets", F.lit(0)).alias("buckets"), "usual_return")


def training_set(m: DataFrame, catalog: DataFrame, clean: DataFrame, hours: int = 4) -> DataFrame:
    """What was known about an asset at each quarter hour, and its log return
    over the next `hours`.

    Known are the posts of the last `hours` that had arrived.  Posts are summed
    first by the quarter hours from and to which they count; only these sums
    are spread over the times between."""
    step = period_seconds(SLOT) * 1_000_000
    time, arrived = epoch_micros("__time"), epoch_micros("ingested_at")
    first = F.greatest(_up(time + 1, step), _up(arrived, step),
                       epoch_micros(F.lit(HISTORY_START).cast("timestamp_ntz")) + hours * HOUR_US)
    end = time + hours * HOUR_US
    scores = {"sentiment": "sentiment"} | {f"avg_emotion_{e}": c for e, c in zip(EMOTIONS, EMOTION_COLUMNS)}
    sums = [f(valid_score(c)).alias(f"_{k}_{name}") for name, c in scores.items() for k, f in (("s", F.sum), ("n", F.count))]
    tokens = asset_tokens(catalog)
    runs = m.join(tokens, "asset").groupBy("asset", "token", first.alias("_first"), (end - F.pmod(end, F.lit(step))).alias("_last")).agg(
        F.count("*").alias("_rows"), *sums).filter("_first <= _last")
    times = runs.withColumn("_at", F.explode(F.sequence("_first", "_last", F.lit(step))))
    known = times.groupBy("asset", "token", "_at").agg(F.sum("_rows").alias("volume"), *[
        F.try_divide(F.sum(f"_s_{name}"), F.sum(f"_n_{name}")).alias(name) for name in scores]).withColumn("__time", from_epoch_micros(F.col("_at")))
    return known.join(grid_returns(cut_lineage(grid_prices(clean)), hours), ["token", "__time"]).select(
        "asset", "__time", "volume", *scores, F.ln("ratio").alias(f"return_{hours}h"))


def portfolio_returns(m: DataFrame, catalog: DataFrame, clean: DataFrame, least: int = 3) -> DataFrame:
    """Daily return of the third of assets with the best sentiment, of the
    worst third, and their difference, also summed up over the days."""
    end = F.timestamp_add("DAY", F.lit(1), time_floor("__time", "1 day"))
    scores = m.filter(F.col("ingested_at") < end).groupBy("asset", end.alias("__time")).agg(
        F.round(F.avg(valid_score("sentiment")), 9).alias("score")).filter("score is not null")
    returns = grid_returns(cut_lineage(grid_prices(clean, "1 day")), 24)
    day = Window.partitionBy("__time")
    rank = F.row_number().over(day.orderBy(F.desc("score"), "asset"))
    ranked = scores.join(asset_tokens(catalog), "asset").join(returns, ["token", "__time"]).select(
        "__time", (F.col("ratio") - 1).alias("r"), rank.alias("rank"), F.count("*").over(day).alias("n"))
    third = F.floor(F.col("n") / 3)
    days = ranked.groupBy("__time", "n").agg(
        F.avg(F.when(F.col("rank") <= third, F.col("r"))).alias("top_return"),
        F.avg(F.when(F.col("rank") > F.col("n") - third, F.col("r"))).alias("bottom_return")).filter(F.col("n") >= least)
    days = days.select(F.date_sub(F.to_date("__time"), 1).alias("day"), F.col("n").alias("assets"), "top_return", "bottom_return",
                       (F.col("top_return") - F.col("bottom_return")).alias("spread"))
    return days.withColumn("cumulative_spread", F.sum("spread").over(Window.orderBy("day")))  # one row for each day


def source_hit_rates(m: DataFrame, catalog: DataFrame, clean: DataFrame, hours: int = 24) -> DataFrame:
    """Per domain, how often a post's sentiment had the sign of the asset's
    return over the next `hours`."""
    clean = clean.withColumn("value", F.col("value").cast("double"))
    ends = checked_broadcast(clean.groupBy("token").agg(F.max("__time").alias("_end")))
    score = valid_score("sentiment")
    rows = (m.filter(F.col("domain").isNotNull() & (score != 0)).join(asset_tokens(catalog), "asset").join(ends, "token")
            .withColumn("_later", F.timestamp_add("HOUR", F.lit(hours), F.col("__time"))).filter("_later <= _end")
            .select("token", "domain", (F.col("sentiment") > 0).alias("_up"), "__time", "_later"))
    grid = cut_lineage(grid_prices(clean))
    priced = prices_at(prices_at(rows, clean, grid, "__time", "_p"), clean, grid, "_later", "_q")
    change = F.ln(F.col("_q") / F.col("_p"))
    rose = F.col("_r") > 0
    return priced.withColumn("_r", change).filter("_r <> 0").groupBy("domain").agg(
        F.count("*").alias("posts"), F.count_if(F.col("_up") == rose).alias("hits"), F.avg((F.col("_up") == rose).cast("double")).alias("hit_rate"),
        F.avg(rose.cast("double")).alias("up_share"), F.avg(F.when(F.col("_up"), F.col("_r")).otherwise(-F.col("_r"))).alias("signed_return"))


# --- DuckDB statements of what the studies return --------------------------------------

# px: one price for each moment; ends: the last tick of each token.
_PRICES_CTE = f"""{MATCHED_POSTS_SQL_CTE},
px AS MATERIALIZED (SELECT token, __time AS t, max(value) AS v FROM ({CLEAN_TICKS_SQL}) GROUP BY ALL),
ends AS (SELECT token, max(t) AS last FROM px GROUP BY 1)"""


def _return_sql(rows: str, start: str, hours: str) -> str:
    """`rows` r joined to the prices at its start (a.v) and `hours` later (b.v)."""
    return f"""(SELECT *, {start} AS s, {start} + to_hours({hours}) AS e FROM {rows}) r
  JOIN ends ON ends.token = r.price_token AND r.e <= ends.last
  ASOF JOIN px a ON a.token = r.price_token AND a.t <= r.s
  ASOF JOIN px b ON b.token = r.price_token AND b.t <= r.e"""


SOURCE_HIT_RATES_SQL = f"""WITH {_PRICES_CTE},
w AS (SELECT m.domain, m.sentiment, m.__time, c.price_token FROM m JOIN asset_catalog c USING (asset)
      WHERE domain IS NOT NULL AND sentiment <> 0 AND NOT isnan(sentiment)),
r AS (SELECT r.domain, r.sentiment, ln(b.v / a.v) AS r FROM {_return_sql("w", "__time", "24")})
SELECT domain, count(*) AS posts, count(*) FILTER (WHERE (r > 0) = (sentiment > 0)) AS hits,
       hits / posts AS hit_rate, avg((r > 0)::INT) AS up_share, avg(r * sign(sentiment)) AS signed_return
FROM r WHERE r <> 0 GROUP BY 1"""

_KNOWN_MEANS_SQL = ", ".join(
    f"avg({c}) FILTER (WHERE NOT isnan({c})) AS {name}"
    for name, c in [("sentiment", "sentiment"), *((f"avg_emotion_{e}", f"emotion_{e}") for e in EMOTIONS)])
TRAINING_SET_SQL = f"""WITH {_PRICES_CTE},
t AS (SELECT unnest(generate_series(TIMESTAMP '2023-10-17 04:00:00', TIMESTAMP '2024-03-05', INTERVAL 15 MINUTE)) AS t),
k AS (SELECT m.asset, t.t, c.price_token, count(*) AS volume, {_KNOWN_MEANS_SQL}
      FROM m JOIN asset_catalog c USING (asset) JOIN t ON t.t > m.__time AND t.t <= m.__time + INTERVAL 4 HOUR AND m.ingested_at <= t.t
      GROUP BY ALL)
SELECT r.asset, r.t AS __time, r.volume, r.sentiment, {", ".join(f"r.avg_emotion_{e}" for e in EMOTIONS)}, ln(b.v / a.v) AS return_4h
FROM {_return_sql("k", "t", "4")}"""

PORTFOLIO_SQL = f"""WITH {_PRICES_CTE},
d AS (SELECT asset, date_trunc('day', __time) + INTERVAL 1 DAY AS day_end,
             round(avg(sentiment) FILTER (WHERE NOT isnan(sentiment)), 9) AS score
      FROM m WHERE ingested_at < date_trunc('day', __time) + INTERVAL 1 DAY GROUP BY ALL),
w AS (SELECT d.*, c.price_token FROM d JOIN asset_catalog c USING (asset) WHERE score IS NOT NULL),
r AS (SELECT r.day_end, b.v / a.v - 1 AS r, row_number() OVER (PARTITION BY r.day_end ORDER BY r.score DESC, r.asset) AS i,
             count(*) OVER (PARTITION BY r.day_end) AS n FROM {_return_sql("w", "day_end", "24")}),
g AS (SELECT CAST(day_end - INTERVAL 1 DAY AS DATE) AS day, n AS assets, avg(r) FILTER (WHERE i <= n // 3) AS top_return,
             avg(r) FILTER (WHERE i > n - n // 3) AS bottom_return FROM r WHERE n >= 3 GROUP BY ALL)
SELECT *, top_return - bottom_return AS spread, sum(top_return - bottom_return) OVER (ORDER BY day) AS cumulative_spread FROM g"""


def returns_after_spikes_sql(spikes: str) -> str:
    """The spike study over the statement of the spikes."""
    return f"""WITH {_PRICES_CTE}, spikes AS ({spikes}),
g AS (SELECT asset, unnest(generate_series(min(time_bucket(INTERVAL 15 MINUTE, __time)), max(time_bucket(INTERVAL 15 MINUTE, __time)),
             INTERVAL 15 MINUTE)) AS b FROM m GROUP BY asset),
h AS (SELECT unnest([1, 4, 24]) AS horizon_hours),
w AS (SELECT g.asset, g.b, h.horizon_hours, c.price_token, s.asset IS NOT NULL AS spike
      FROM g JOIN asset_catalog c USING (asset) CROSS JOIN h LEFT JOIN spikes s ON s.asset = g.asset AND s.__time = g.b),
r AS (SELECT r.asset, r.horizon_hours, r.spike, ln(b.v / a.v) AS r FROM {_return_sql("w", "b + INTERVAL 15 MINUTE", "horizon_hours")})
SELECT c.asset, h.horizon_hours, count(r.r) FILTER (WHERE r.spike) AS spikes, avg(r.r) FILTER (WHERE r.spike) AS spike_return,
       count(r.r) AS buckets, avg(r.r) AS usual_return
FROM asset_catalog c CROSS JOIN h LEFT JOIN r ON r.asset = c.asset AND r.horizon_hours = h.horizon_hours
WHERE c.price_token IS NOT NULL GROUP BY ALL"""
