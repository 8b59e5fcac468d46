"""Statistics, insight labels, quality checks and monitors on hand-made rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from tidewatch.operators import monitor as M
from tidewatch.operators import quality as Q
from tidewatch.operators import series as S
from tidewatch.plans import common as C
from tidewatch.plans import series as SP

D = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
AS_OF = dt.datetime(2024, 1, 3, 23, 59, 59)


def _summary(spark, rows):
    return spark.createDataFrame(rows, "analysis_date date, reddit_ai_posts_count int, "
                                       "github_ai_repos_count int, crypto_ai_projects_count int")


def test_correlation_cases(spark):
    out = S.correlation_analysis(_summary(spark, [(D[0], 1, 2, 5), (D[1], 2, 4, 5), (D[2], 3, 6, 5)]), AS_OF).first()
    assert (out.status, out.data_points) == ("OK", 3)
    assert out.rg == pytest.approx(1.0) and out.rc is None and out.gc is None
    assert out.posts_slope == pytest.approx(1.0) and out.posts_trend == "Increasing"
    assert out.coins_slope == pytest.approx(0.0) and out.coins_trend == "Decreasing"
    assert out.insights == ["strong_positive"]
    short = S.correlation_analysis(_summary(spark, [(D[1], 1, 2, 5), (D[2], 2, 4, 5)]), AS_OF).first()
    assert (short.status, short.rg, short.insights) == ("Insufficient data", None, [])
    neg = S.correlation_analysis(_summary(spark, [(D[0], 1, 3, 1), (D[1], 2, 2, 2), (D[2], 3, 1, 3)]), AS_OF).first()
    assert neg.rg == pytest.approx(-1.0)


def test_slope_ignores_date_gaps(spark):
    df = spark.createDataFrame([("x", D[0], 10.0), ("x", D[1], 20.0), ("x", D[9], 30.0),
                                ("y", D[0], 5.0), ("y", D[1], 5.0), ("y", D[2], 5.0), ("z", D[0], 1.0)],
                               "g string, d date, v double")
    got = {r.g: r for r in S.series_trend(df, ["g"], "d", F.col("v")).collect()}
    assert got["x"].slope == pytest.approx(10.0) and got["x"].trend == "Increasing"
    assert got["y"].slope == pytest.approx(0.0) and got["y"].trend == "Decreasing"
    assert got["z"].slope is None and got["z"].trend is None


def test_sentiment_trend_is_unweighted(spark):
    daily = spark.createDataFrame([(D[0], 1.0, 1, 1), (D[1], 0.0, 3, 0)],
                                  "day date, avg_sentiment double, post_count bigint, ai_post_count bigint")
    out = S.sentiment_report(daily).first()
    assert out.mean_sentiment == pytest.approx(0.5) and out.slope == pytest.approx(-1.0)
    assert (out.trend, out.total_ai_posts, out.posts_per_day) == ("Declining", 1, 2.0)
    assert out.insights == ["positive", "declining"]


@pytest.mark.parametrize("mean,slope,want", [
    (0.1, 0.01, ["neutral"]), (0.21, 0.005, ["positive", "momentum"]), (-0.2, -0.02, ["negative", "declining"]),
])
def test_sentiment_insights(spark, mean, slope, want):
    row = spark.range(1).select(S.sentiment_insights(F.lit(mean), F.lit(slope)).alias("i")).first()
    assert row.i == want


@pytest.mark.parametrize("rg,rc,gc,want", [
    (0.5, 0.3, 0.4, ["weak"]), (-0.6, 0.31, 0.41, ["strong_negative", "moderate_social_market",
                                                  "moderate_dev_market"]), (None, None, None, ["weak"]),
])
def test_correlation_insights(spark, rg, rc, gc, want):
    c = [F.lit(v).cast("double") for v in (rg, rc, gc)]
    assert spark.range(1).select(S.correlation_insights(*c).alias("i")).first().i == want


def test_weeks_start_on_monday(spark):
    rows = [(dt.date(2024, 1, 7), 1, 1, 1, None), (dt.date(2024, 1, 8), 3, 1, 1, None)]
    df = spark.createDataFrame(rows, "analysis_date date, reddit_ai_posts_count int, github_ai_repos_count int, "
                                     "crypto_ai_projects_count int, reddit_github_correlation decimal(5,4)")
    got = sorted((r.week, r.position) for r in S.weekly_trends(df).collect())
    assert got == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 8), 1)]


def test_trailing_correlation_matches_numpy(spark):
    summary = SP.build_summary(spark, folder("odd")).orderBy("analysis_date").collect()
    by_date = {r.analysis_date: r for r in summary}
    for r in summary[::17]:
        window = [x for x in summary if r.analysis_date - dt.timedelta(days=30) <= x.analysis_date <= r.analysis_date]
        p = np.array([x.reddit_ai_posts_count for x in window], dtype=float)
        g = np.array([x.github_ai_repos_count for x in window], dtype=float)
        if len(window) >= 3 and p.std() > 0 and g.std() > 0:
            want = round(float(np.corrcoef(p, g)[0, 1]), 4)
            assert float(by_date[r.analysis_date].reddit_github_correlation) == pytest.approx(want, abs=1e-4)


def test_replay_sees_only_rows_loaded_by_its_day(spark):
    path = folder("odd")
    posts = C.posts(spark, path, sentiment=False)
    repos, coins = C.repos(spark, path), C.coins(spark, path)
    history = {r.analysis_date: r for r in S.summary_history(posts, repos, coins).collect()}
    for d in sorted(history)[::29]:
        cut = dt.datetime.combine(d, dt.time(23, 59, 59))

        def seen(df):
            return df.where(F.col("extracted_at") <= F.lit(cut).cast("timestamp_ntz")).withColumn(
                "sentiment_score", F.lit(None).cast("double"))

        rebuilt = S.daily_summary(seen(posts), seen(repos), seen(coins), cut).where(
            F.col("analysis_date") == F.lit(d)).first()
        got = history[d]
        for c in S.COUNT_COLS + S.CORR_COLS:
            assert getattr(got, c) == getattr(rebuilt, c), (d, c)


def _suite_results(spark, df, suite, as_of):
    return {r[0]: r for r in Q.evaluate(df, suite, as_of)}


def test_null_share_boundary(spark):
    df = spark.createDataFrame([(i, None if i < 3 else 1, None if i < 4 else 1) for i in range(20)],
                               "id int, a int, b int")
    got = _suite_results(spark, df, Q.Suite("t", max_null_fraction=0.15), AS_OF)
    assert got["null_percentage_a"][1] == "PASS" and got["null_percentage_b"][1] == "WARNING"
    assert "null_percentage_id" not in got


def test_freshness_boundary(spark):
    as_of = dt.datetime(2024, 1, 3, 12, 0, 0)
    for age, status in ((dt.timedelta(hours=25), "PASS"), (dt.timedelta(hours=25, seconds=1), "WARNING")):
        df = spark.createDataFrame([(1, as_of - age)], "id int, extracted_at timestamp_ntz")
        assert _suite_results(spark, df, Q.Suite("t"), as_of)["data_freshness_extracted_at"][1] == status


@pytest.mark.parametrize("value,status,metric", [
    (True, "PASS", 1.0), (False, "FAIL", 0.0), (2, "PASS", 2.0), (0, "FAIL", 0.0), (None, "WARNING", 0.0),
])
def test_sql_check_results(value, status, metric):
    name, got_status, _, got_metric, threshold = Q._rule_result("sql_check_x", "sql", value)
    assert (got_status, got_metric, threshold) == (status, metric, 1.0)


def test_business_rule_null_fails():
    assert Q._rule_result("business_rule_x", "business", None)[1] == "FAIL"


def test_range_and_distribution(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (11.0,), (None,)], "x double")
    r = Q.range_check(df, "x", "x", 0, 10).first()
    assert (r.metric_value, r.status, r.observed_min, r.observed_max) == (1.0, "WARNING", 0.0, 11.0)
    open_top = Q.range_check(df, "x", "x", 0, None).first()
    assert open_top.metric_value == 0.0
    for values, want in (([1.0, 2.0, 3.0], 0.5), ([5.0, 5.0], None), ([-1.0, 1.0], None), ([-1.0, -2.0, -3.0], -0.5)):
        d = spark.createDataFrame([(v,) for v in values], "x double")
        got = _suite_results(spark, d, Q.Suite("t", distributions=(Q.Distribution("d", "x", 2.0),)), AS_OF)
        if want is None:
            assert "distribution_d" not in got
        else:
            assert got["distribution_d"][3] == pytest.approx(want) and got["distribution_d"][1] == "PASS"


def test_gate_raises_after_saving(spark, scratch):
    from tidewatch.plans.quality import run_suite

    df = spark.createDataFrame([(1,), (2,)], "id int")
    log = f"{scratch}/log"
    run_suite(spark, lambda: df, Q.Suite("t", min_records=1), AS_OF, log, enforce=True)  # passes
    with pytest.raises(Q.QualityGateError):
        run_suite(spark, lambda: df, Q.Suite("t", min_records=5), AS_OF, log, enforce=True)
    saved = spark.read.parquet(log)
    assert saved.where("metric_name = 'record_count' AND status = 'FAIL'").count() == 1


def test_compare_counts_boundary(spark):
    for n, status in ((49, "WARNING"), (50, "PASS")):
        row = Q.compare_counts(spark.range(n)).first()
        assert (row.source_count, row.baseline_count, row.status) == (n, 50, status)


def test_monitor_boundaries(spark):
    as_of = dt.datetime(2024, 1, 3, 12, 0, 0)
    fresh = spark.createDataFrame([(as_of - dt.timedelta(hours=25),)], "extracted_at timestamp_ntz")
    stale = spark.createDataFrame([(as_of - dt.timedelta(hours=25, seconds=1),)], "extracted_at timestamp_ntz")
    empty = spark.createDataFrame([], "extracted_at timestamp_ntz")
    got = {r.table_name: r for r in M.freshness({"f": fresh, "s": stale, "e": empty}, as_of).collect()}
    assert (got["f"].alert, got["s"].alert, got["e"].alert) == (False, True, True)
    assert got["e"].hours_old is None and got["f"].alert_line is None and "25" in got["s"].alert_line
    for n, alert in ((5, False), (6, True)):
        checks = spark.createDataFrame([("t", "m", 1.0, 1.0, "FAIL", as_of)] * n,
                                       "table_name string, metric_name string, metric_value double, "
                                       "threshold_value double, status string, check_timestamp timestamp_ntz")
        assert M.failure_alert(checks, as_of).first().alert is alert


def test_conform_table_casts_and_fills_defaults(spark, scratch):
    from tidewatch.sources import schemas

    df = spark.createDataFrame([("p1", None, "t", "5"), (None, None, "x", "1")],
                               "id string, run_date date, title string, score string")
    [row] = schemas.conform_table(df.where("id is not null"), "reddit_posts", AS_OF).collect()
    with pytest.raises(Exception, match="reddit_posts has a row without id"):
        schemas.conform_table(df, "reddit_posts", AS_OF).collect()
    assert (row.run_date, row.ai_related, row.score, row.extracted_at) == (AS_OF.date(), False, 5, AS_OF)
    assert schemas.create_table(spark, f"{scratch}/posts", "reddit_posts")
    assert not schemas.create_table(spark, f"{scratch}/posts", "reddit_posts")


def test_normalize_timestamps_and_filter_flagged(spark):
    from tidewatch.operators import enrich

    df = spark.createDataFrame([(1798346604.5, "2026-12-29T01:14:18.123Z", True, 1),
                                (0.0, "not a date", None, 2), (1.0, "2026-12-29T10:00:00+02:00", True, None)],
                               "created_utc double, last_updated string, ai_related boolean, score int")
    out = enrich.normalize_timestamps(df, ["created_utc"], ["last_updated"]).collect()
    assert out[0].created_utc == dt.datetime(2026, 12, 27, 4, 43, 24, 500000)
    assert out[0].last_updated == dt.datetime(2026, 12, 29, 1, 14, 18, 123000)
    assert out[2].last_updated == dt.datetime(2026, 12, 29, 8)
    assert out[1].last_updated is None and out[1].created_utc == dt.datetime(1970, 1, 1)
    assert enrich.filter_flagged(df, not_null=["score"]).count() == 1


def test_grouped_analysis_equals_per_group_runs(spark):
    rows = [("a", D[i], i, 2 * i + (i % 2), 5 + (i % 3)) for i in range(6)] + \
           [("b", D[i], 10 - i, i, 3) for i in range(4)] + [("c", D[0], 1, 1, 1)]
    df = spark.createDataFrame(rows, "g string, analysis_date date, reddit_ai_posts_count int, "
                                     "github_ai_repos_count int, crypto_ai_projects_count int")
    as_of = dt.datetime.combine(D[5], dt.time(23, 59, 59))
    grouped = {r.g: r for r in S.correlation_analysis(df, as_of, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        alone = S.correlation_analysis(df.where(F.col("g") == g).drop("g"), as_of).first()
        assert grouped[g].asDict() == {"g": g, **alone.asDict()}
    corr = {(r.g, r.analysis_date): r for r in S.trailing_correlations(df, by=["g"]).collect()}
    assert corr[("b", D[3])].reddit_github_correlation == -1


def test_correlations_of_a_billion_rows_a_day(spark):
    days = [(dt.date(2026, 12, 1) + dt.timedelta(days=i), 1_000_000_000 + i * 1_000_000, 1_500_000_000 - i * 2_000_000, 7) for i in range(29)]
    summary = spark.createDataFrame(days, "analysis_date date, " + ", ".join(f"{c} int" for c in S.COUNT_COLS))
    last = S.trailing_correlations(summary).orderBy("analysis_date").collect()[-1]
    assert [last[c] if last[c] is None else float(last[c]) for c in S.CORR_COLS] == [-1.0, None, None]


def test_failing_checks_stop_no_other(spark):
    df = spark.createDataFrame([(1, 0, AS_OF), (2, 4, AS_OF)], "id int, n int, extracted_at timestamp_ntz")
    suite = Q.Suite(
        "t",
        rules=(Q.Rule("divides", "business", lambda _: F.sum(F.col("id") / F.col("n")) > 0), Q.Rule("some", "sql", lambda _: F.count("*"))),
        ranges=(Q.Range("gone", "nowhere", 0, 1), Q.Range("kept", "n", 0, 3)),
        distributions=(Q.Distribution("gone", "nowhere"), Q.Distribution("kept", "n", 5.0)),
    )
    found = {name: (status, message.startswith("check failed")) for name, status, message, _, _ in Q.evaluate(df, suite, AS_OF)}
    assert found == {
        "table_exists": ("PASS", False), "record_count": ("PASS", False), "null_percentage_n": ("PASS", False),
        "data_freshness_extracted_at": ("PASS", False), "business_rule_divides": ("WARNING", True), "sql_check_some": ("PASS", False),
        "statistical_gone": ("WARNING", True), "statistical_kept": ("WARNING", False),
        "distribution_gone": ("WARNING", True), "distribution_kept": ("PASS", False),
    }
