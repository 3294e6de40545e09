"""The approximate queries against exact answers computed by brute force."""

import math

from moodgrid.plans import jobs

from .conftest import data_dir
from .oracle import duck

_BUCKETS_SQL = """WITH cat AS (
  SELECT asset, list_filter(topic_ids, lambda x: x IS NOT NULL) AS tids,
         list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS kws
  FROM asset_catalog
  WHERE len(list_filter(coalesce(topic_ids, []::VARCHAR[]), lambda x: x IS NOT NULL)) > 0
)
SELECT c.asset, time_bucket(INTERVAL 15 MINUTE, p.__time) AS t, count(*) AS v
FROM posts p, cat c
WHERE p.__time >= TIMESTAMP '2023-10-17 00:00:00'
  AND (len(list_intersect(coalesce(p.topics, []::VARCHAR[]), c.tids)) > 0
       OR len(list_intersect(coalesce(p.top_keywords, []::VARCHAR[]), c.kws)) > 0)
GROUP BY ALL"""


def test_bucket_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir()
    exact = duck(folder, _BUCKETS_SQL)
    got = {r.asset: r for r in jobs.approx_bucket_volume_quantiles(spark, folder).collect()}
    for asset, g in exact.groupby("asset"):
        vals = sorted(g["v"].tolist())
        n = len(vals)
        r = got[asset]
        assert r.buckets == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            # ranks (1-based) at which the returned value sits in the sorted list
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (asset, p, q)


def test_distinct_posts_within_error_bounds(spark):
    folder = data_dir("sf0.1")
    exact = duck(folder, "SELECT CAST(__time AS DATE) AS day, count(DISTINCT post_id) AS n, "
                         "count(*) AS rows FROM posts GROUP BY 1")
    got = {r.day: r for r in jobs.approx_distinct_posts_daily(spark, folder).collect()}
    errors = []
    for row in exact.itertuples():
        g = got[row.day.date()]
        assert g.rows == row.rows
        errors.append(abs(g.posts - row.n) / row.n)
    assert max(errors) <= 0.06
    assert sorted(errors)[int(0.95 * len(errors)) - 1] <= 0.02
