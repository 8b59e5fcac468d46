"""Jobs without a SQL statement, checked against brute-force computations."""

import datetime as dt
import glob
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import folder
from tidewatch.functions import keywords
from tidewatch.operators import quality as Q
from tidewatch.plans import common as C
from tidewatch.plans import daily_run, quality, series

AS_OF = C.RUN_AS_OF


def _flag(texts, words):
    return texts.map(lambda t: any(w in t for w in words))


def _frames(path):
    posts = pd.read_parquet(f"{path}/post_snapshots.parquet")
    repos = pd.read_parquet(f"{path}/repo_snapshots.parquet")
    coins = pd.read_parquet(f"{path}/coin_snapshots.parquet")
    posts["ai"] = _flag((posts.title.fillna("") + " " + posts.selftext.fillna("")).str.lower(), keywords.POST_KEYWORDS)
    repos["ai"] = _flag((repos.name.fillna("") + " " + repos.description.fillna("")).str.lower(),
                        keywords.REPO_KEYWORDS)
    coins["ai"] = _flag((coins.name.fillna("") + " " + coins.id.fillna("")).str.lower(), keywords.COIN_KEYWORDS)
    return posts, repos, coins


def _daily_counts(path):
    posts, repos, coins = _frames(path)
    counts = pd.concat([
        df.groupby("run_date").ai.sum().rename(name)
        for df, name in ((posts, "p"), (repos, "g"), (coins, "c"))], axis=1).fillna(0)
    return counts.sort_index()


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_correlation_report_matches_numpy(spark, scratch, data):
    path = folder(data)
    counts = _daily_counts(path)
    today = AS_OF.date()
    window = counts[(counts.index >= today - dt.timedelta(days=30)) & (counts.index <= today)]
    out = series.correlation_analysis_report(spark, path, report_dir=f"{scratch}/report").first()
    assert out.data_points == len(window)
    x = np.arange(len(window))
    for col, got in (("p", out.posts_slope), ("g", out.repos_slope), ("c", out.coins_slope)):
        assert got == pytest.approx(np.polyfit(x, window[col].to_numpy(float), 1)[0], abs=1e-9)
    for (a, b), got in ((("p", "g"), out.rg), (("p", "c"), out.rc), (("g", "c"), out.gc)):
        assert got == pytest.approx(np.corrcoef(window[a], window[b])[0, 1], abs=1e-9)
    assert out.report in open(glob.glob(f"{scratch}/report/part-*")[0]).read()


def test_daily_report_matches_summary(spark, scratch):
    path = folder("odd")
    out = series.daily_insights_report(spark, path, report_dir=f"{scratch}/r").collect()
    summary = {r.analysis_date: r for r in series.build_summary(spark, path).collect()}
    assert len(out) == 1
    row, want = out[0], summary[AS_OF.date()]
    assert row.reddit_ai_posts_count == want.reddit_ai_posts_count
    assert row.reddit_github_correlation == pytest.approx(round(float(want.reddit_github_correlation), 2))
    assert str(row.reddit_ai_posts_count) in row.report
    none = series.daily_insights_report(spark, path, as_of=dt.datetime(2030, 1, 1), report_dir=f"{scratch}/n")
    assert none.count() == 0


def test_sentiment_report_matches_numpy(spark, scratch):
    path = folder("odd")
    daily = series.daily_sentiment(spark, path).orderBy("day").toPandas()
    out = series.sentiment_impact_report(spark, path, report_dir=f"{scratch}/s").first()
    x = np.arange(len(daily))
    assert out.days == len(daily)
    assert out.mean_sentiment == pytest.approx(daily.avg_sentiment.mean())
    assert out.slope == pytest.approx(np.polyfit(x, daily.avg_sentiment.to_numpy(float), 1)[0], abs=1e-12)
    assert out.total_ai_posts == daily.ai_post_count.sum()
    assert out.posts_per_day == pytest.approx(daily.post_count.mean())


def test_posts_suite_matches_pandas(spark, scratch):
    path = folder("odd")
    got = {r.check_name: r for r in quality.quality_suite_posts(spark, path, log_dir=f"{scratch}/log").collect()}
    posts = pd.read_parquet(f"{path}/post_snapshots.parquet")
    n = len(posts)
    assert got["record_count"].metric_value == n
    for col in ("title", "selftext", "score", "subreddit", "author", "url", "created_utc"):
        pct = 100.0 * posts[col].isna().sum() / n
        assert got[f"null_percentage_{col}"].metric_value == pytest.approx(pct)
        assert got[f"null_percentage_{col}"].status == ("PASS" if pct <= 15 else "WARNING")
    hours = (AS_OF - posts.extracted_at.max()).total_seconds() / 3600
    assert got["data_freshness_extracted_at"].metric_value == pytest.approx(hours)
    scored = posts[posts.score > 0]
    ratio = (scored.num_comments / scored.score).mean()
    assert got["sql_check_reasonable_comment_ratio"].status == ("PASS" if ratio < 5 else "FAIL")
    cv = posts.score.std() / posts.score.mean()
    assert got["distribution_score_distribution"].metric_value == pytest.approx(cv)
    assert got["business_rule_sentiment_range_check"].status == "PASS"
    log = spark.read.parquet(f"{scratch}/log")
    assert log.where("table_name = 'reddit_posts'").count() == len(got)


def test_gate_summary_counts_the_suite(spark, scratch):
    path = folder("odd")
    results = quality.quality_suite_posts(spark, path, log_dir=f"{scratch}/log").collect()
    gate = quality.quality_gate_summary(spark, path).first()
    statuses = [r.status for r in results]
    assert (gate.total, gate.passed, gate.warnings, gate.failed) == (
        len(results), statuses.count("PASS"), statuses.count("WARNING"), statuses.count("FAIL"))
    assert gate.failed_checks == sorted(r.check_name for r in results if r.status == "FAIL")
    assert gate.verdict == ("fail" if gate.failed else "pass")


def clean_copy(spark, target):
    """The tables without the quirks that the quality gates stop at."""
    path = folder("sf0.01")  # has enough rows a day for the minimum counts
    for name in os.listdir(path):
        df = spark.read.parquet(f"{path}/{name}")
        if name in ("post_pages.parquet", "repo_pages.parquet", "coin_pages.parquet"):
            df = df.where("http_status <> 200")
        elif name == "repo_snapshots.parquet":
            df = df.where("stars >= 0 and created_at <= timestamp_ntz'2026-12-29'").withColumn("description", F.lit("machine learning"))
        elif name == "coin_snapshots.parquet":
            df = df.where("current_price > 0 and coalesce(abs(price_change_24h), 0) <= 1000")
        elif name == "post_snapshots.parquet":
            df = df.where("score > 0 and num_comments < 3 * score")
        df.write.parquet(f"{target}/{name}")
    return target


def test_daily_run_stops_at_a_failed_gate_but_keeps_the_load(spark, scratch):
    warehouse = f"{scratch}/wh"
    log = {r.step: r.status for r in daily_run.daily_run(spark, folder("odd"), warehouse).collect()}
    assert all(log[f"load_{s}"] == "done" for s in ("posts", "repos", "coins"))
    assert log["quality_repos"] == log["quality_coins"] == "failed"
    assert log["quality_summary"] == log["daily_report"] == "skipped"
    assert spark.read.parquet(f"{warehouse}/post_snapshots").count() > 0
    metrics = spark.read.parquet(f"{warehouse}/data_quality_metrics")
    assert metrics.select("table_name").distinct().count() == 3


def test_daily_run_ends_with_the_report(spark, scratch):
    warehouse = f"{scratch}/wh"
    log = {r.step: (r.status, r.detail) for r in daily_run.daily_run(spark, clean_copy(spark, f"{scratch}/in"), warehouse).collect()}
    assert not {s: r for s, r in log.items() if r[0] in ("failed", "skipped")}
    assert os.listdir(f"{warehouse}/reports/daily_insights")


def test_missing_table_fails_after_saving(spark, scratch):
    log = f"{scratch}/log"
    with pytest.raises(Q.QualityGateError):
        quality.run_table_suite(spark, f"{scratch}/absent", Q.POSTS_SUITE, AS_OF, log)
    saved = spark.read.parquet(log).collect()
    assert [(r.metric_name, r.status) for r in saved] == [("table_exists", "FAIL")]


def test_a_broken_rule_stops_no_other(spark):
    rules = (Q.Rule("absent", "business", lambda as_of: F.max("no_such_column") > 0), Q.Rule("present", "business", lambda as_of: F.max("n") > 0))
    suite = Q.Suite("t", min_records=0, fail_on_empty=False, rules=rules)
    df = spark.createDataFrame([(1,)], "n int")
    got = {r[0]: r[1] for r in Q.evaluate(df, suite, AS_OF)}
    assert (got["business_rule_absent"], got["business_rule_present"]) == ("WARNING", "PASS")
    assert "business_rule_present" in {r[0] for r in Q.evaluate(df.limit(0), suite, AS_OF)}


def test_analysis_run_has_the_figures_of_its_reports(spark, scratch):
    path = folder("odd")
    rows = {(r.analysis, r.measure): r for r in series.analysis_run(spark, path, report_dir=f"{scratch}/a").collect()}
    assert len(rows) == 12
    for name, job in (("correlation", series.correlation_analysis_report), ("sentiment", series.sentiment_impact_report)):
        report = job(spark, path).first()
        assert spark.read.text(f"{scratch}/a/{name}").count() > 0
        for measure in series.ANALYSIS_MEASURES[name]:
            row = rows[name, measure]
            assert (row.value, row.status, row.insights) == (report[measure], report.status, report.insights)


def test_daily_report_reads_only_its_days(spark):
    summary = series.build_summary(spark, folder("sf0.001"), since=AS_OF.date())
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(run_date") == 3
