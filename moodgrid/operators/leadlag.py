"""Which media channels pick up an asset first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.functions.time import epoch_micros
from moodgrid.operators.channels import Channel, channel_memberships
from moodgrid.operators.matching import MATCHED_POSTS_SQL_CTE
from moodgrid.session import cut_lineage

HOUR_US = 3600 * 1_000_000


def channel_lead_lag(m: DataFrame, channels: list[Channel], max_lag: int = 6) -> DataFrame:
    """Correlation of a channel's hourly posts with another's `lag_hours` later,
    over all hours between an asset's first and last matched post.

    Empty hours add nothing to the sums behind a correlation, so only hours
    with posts are stored and joined; the number of hours comes from the
    range.  The sums are exact, so a constant side is told for certain."""
    hour = F.floor(epoch_micros("__time") / F.lit(HOUR_US)).alias("h")
    names = F.when(F.size(channel_memberships(channels)) > 0, channel_memberships(channels)).otherwise(
        F.array(F.lit(None).cast("string")))
    hours = cut_lineage(m.select("asset", hour, F.explode(names).alias("channel")).groupBy("asset", "h", "channel").agg(
        F.count("*").cast("decimal(38,0)").alias("v")))
    span = hours.groupBy("asset").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_hours")
    posts = hours.filter("channel is not null").join(span, "asset")
    lead = posts.select("asset", F.col("channel").alias("leader"), lags, "h", "hi", F.col("v").alias("x")).filter("h + lag_hours <= hi")
    follow = posts.select("asset", F.col("channel").alias("follower"), lags, "h", "lo", F.col("v").alias("y")).withColumn(
        "h", F.col("h") - F.col("lag_hours")).filter("h >= lo")
    totals = lambda df, side, c: df.groupBy("asset", side, "lag_hours").agg(
        F.sum(c).alias(f"s{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q{c}"))
    both = lead.join(follow.drop("lo"), ["asset", "lag_hours", "h"]).groupBy("asset", "leader", "follower", "lag_hours").agg(
        F.sum(F.col("x") * F.col("y")).alias("xy"))
    every = [c.name for c in channels]
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("leader"), F.lit(b).alias("follower")) for a in every for b in every if a != b]))
    grid = span.select("asset", "lo", "hi", lags).select("*", pairs.alias("p")).select(
        "asset", "p.*", "lag_hours", F.greatest(F.col("hi") - F.col("lo") + 1 - F.col("lag_hours"), F.lit(0)).alias("n"))
    key = ["asset", "leader", "follower", "lag_hours"]
    out = (grid.join(both, key, "left").join(totals(lead, "leader", "x"), ["asset", "leader", "lag_hours"], "left")
           .join(totals(follow, "follower", "y"), ["asset", "follower", "lag_hours"], "left").fillna(0, ["xy", "sx", "qx", "sy", "qy"]))
    n = F.col("n").cast("decimal(18,0)")
    spread = lambda c: (n * F.col(f"q{c}") - F.col(f"s{c}") * F.col(f"s{c}")).cast("double")
    shared = (n * F.col("xy") - F.col("sx") * F.col("sy")).cast("double")
    varied = (F.col("n") >= 3) & (spread("x") > 0) & (spread("y") > 0)
    return out.select(*key, "n", F.when(varied, shared / F.sqrt(spread("x")) / F.sqrt(spread("y"))).alias("corr"))


CHANNEL_LEAD_LAG_SQL = f"""WITH {MATCHED_POSTS_SQL_CTE},
c AS (SELECT DISTINCT channel, rule_kind, rule_value FROM channel_rules), names AS (SELECT DISTINCT channel FROM c),
g AS (SELECT asset, unnest(generate_series(min(date_trunc('hour', __time)), max(date_trunc('hour', __time)), INTERVAL 1 HOUR)) AS h
      FROM m GROUP BY asset),
k AS (SELECT asset, channel, date_trunc('hour', __time) AS h, count(DISTINCT rid) AS v
      FROM m JOIN c ON (rule_kind = 'domain' AND domain = rule_value) OR (rule_kind = 'source_type' AND source_type = rule_value) GROUP BY ALL),
v AS MATERIALIZED (SELECT g.asset, g.h, names.channel, coalesce(k.v, 0)::DOUBLE AS v
      FROM g CROSS JOIN names LEFT JOIN k ON k.asset = g.asset AND k.h = g.h AND k.channel = names.channel),
l AS (SELECT unnest(range(7))::INT AS lag_hours),
ahead AS MATERIALIZED (SELECT asset, channel, v, lag_hours, h + to_hours(lag_hours) AS h FROM v CROSS JOIN l),
pairs AS (SELECT a.asset, a.channel AS leader, b.channel AS follower, a.lag_hours, count(*) AS n, corr(a.v, b.v) AS r,
             var_samp(a.v) > 0 AND var_samp(b.v) > 0 AS varied
      FROM ahead a JOIN v b ON a.asset = b.asset AND a.h = b.h WHERE a.channel <> b.channel GROUP BY ALL),
every AS (SELECT DISTINCT asset, a.channel AS leader, b.channel AS follower, lag_hours
          FROM g, names a, names b, l WHERE a.channel <> b.channel)
SELECT e.*, coalesce(n, 0) AS n, CASE WHEN n >= 3 AND varied THEN r END AS corr
FROM every e LEFT JOIN pairs USING (asset, leader, follower, lag_hours)"""
