"""Physical plans: no Python in the jobs, one scan per suite, pruned partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tidewatch.operators import quality as Q
from tidewatch.plans import analytics, common, series
from tidewatch.sources import snapshots as SN
from tidewatch.sources import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    analytics.post_sentiment, analytics.community_daily_metrics, analytics.top_engagement_posts,
    analytics.author_ai_activity, series.daily_sentiment, series.weekly_trends,
])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, folder("odd")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_suite_scans_the_table_once(spark):
    df = common.posts(spark, folder("odd"))
    aggs, _ = Q._aggregates(df, Q.POSTS_SUITE, common.RUN_AS_OF)
    plan = _plan(df.agg(*(column for columns in aggs.values() for column in columns)))
    assert plan.count("FileScan") == 1


def test_scans_read_only_needed_columns(spark):
    plan = _plan(series.language_repo_trend(spark, folder("odd")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "topics" not in scan and "stars" not in scan and "language" in scan


def test_upsert_reads_only_touched_partitions(spark, scratch):
    path = f"{scratch}/t"
    spec = SN.SnapshotSpec("t", ("id", "run_date", "title", "score"), fixed=("title",))
    rows = [(f"k{i}", dt.date(2026, 12, 1) + dt.timedelta(days=i % 5), "x", i) for i in range(50)]
    SN.initialize(spark, spark.createDataFrame(rows, "id string, run_date date, title string, score int"),
                  path, spec)
    stored = W.read_table(spark, path).where(F.col("run_date").isin([dt.date(2026, 12, 2)]))
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(run_date" in plan and "2026-12-02" in plan
    assert sorted({r.run_date for r in stored.collect()}) == [dt.date(2026, 12, 2)]
