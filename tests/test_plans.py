"""The physical plans have the shape the jobs are designed for."""

from moodgrid.operators.aggregate import raw_buckets
from moodgrid.plans import jobs
from moodgrid.sources import tables

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_aggregate_reads_posts_once_with_pushed_cutoff(spark):
    folder = data_dir()
    df = raw_buckets(tables.scan_posts(spark, folder), tables.asset_catalog(spark, folder))
    plan = _plan(df)
    assert plan.count("posts.parquet") == 1
    assert "GreaterThanOrEqual(__time" in plan
    assert "BroadcastHashJoin" in plan
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_reports_stay_in_the_jvm(spark):
    folder = data_dir()
    for job in (jobs.asset_daily_summary, jobs.activity_sessions, jobs.rolling_sentiment_24h,
                jobs.price_candles, jobs.market_sentiment_index, jobs.asset_cooccurrence):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__
