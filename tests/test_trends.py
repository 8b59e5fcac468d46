"""Forecasts, leads and lags, and a user's own checks, on rows with known answers.
The jobs with a SQL statement are also held against it in test_oracles."""

import datetime as dt

import pytest

from conftest import folder
from tidewatch.operators.forecast import forecast_counts
from tidewatch.operators.series import lead_lag
from tidewatch.operators.terms import rising_terms
from tidewatch.plans.quality import user_check_run

START = dt.date(2026, 10, 5)  # a Monday


def day(i):
    return START + dt.timedelta(days=i)


def test_forecast_continues_a_line_and_a_constant(spark):
    rows = [("up", day(i), 3 * i) for i in range(60)] + [("flat", day(i), 7) for i in range(60)]
    got = {(r.source, r.day): r for r in forecast_counts(spark.createDataFrame(rows, "source string, day date, n int")).collect()}
    assert len(got) == 14
    for ahead in range(1, 8):
        up, flat = got["up", day(59 + ahead)], got["flat", day(59 + ahead)]
        assert up.forecast == pytest.approx(3 * (59 + ahead)) and up.test_error == pytest.approx(0, abs=1e-6)
        assert up.naive_error == pytest.approx(3 * ahead)
        assert (flat.forecast, flat.test_error) == (7, 0)


def test_forecast_of_short_and_empty_histories(spark):
    schema = "source string, day date, n int"
    got = forecast_counts(spark.createDataFrame([("new", day(0), 4), ("new", None, 9)], schema)).collect()
    assert [(r.forecast, r.test_error, r.naive_error) for r in got] == [(4.0, None, None)] * 7
    assert forecast_counts(spark.createDataFrame([], schema)).count() == 0


def test_lead_is_found(spark):
    wave = [5, 9, 2, 7, 1, 8, 3, 6, 4, 9, 1, 5, 8, 2, 7, 3, 9, 4, 6, 1]
    rows = [(day(i), wave[i], wave[i - 3] if i >= 3 else 0, 2) for i in range(20)]
    daily = spark.createDataFrame(
        rows, "analysis_date date, reddit_ai_posts_count int, github_ai_repos_count int, crypto_ai_projects_count int")
    got = {(r.pair, r.lag): r for r in lead_lag(daily).collect()}
    assert len(got) == 87
    assert [k for k, r in got.items() if r.best] == [("posts_repos", 3)]
    assert got["posts_repos", 3].r == pytest.approx(1) and got["posts_repos", 3].days == 17
    assert all(r.r is None for (pair, _), r in got.items() if pair != "posts_repos")
    assert lead_lag(daily.limit(0)).where("days = 0 and r is null and not best").count() == 87


def test_rising_terms_count_first_snapshots_once(spark):
    rows = [
        ("a", day(0), "Robots robots", True),
        ("b", day(1), None, True),
        ("c", day(7), "ROBOTS and art", True),
        ("c", day(8), "chips", True),
        ("d", day(9), "art", True),
        ("e", day(9), "art", False),
        ("f", day(21), "art", True),
    ]
    posts = spark.createDataFrame(rows, "id string, run_date date, title string, ai_related boolean")
    got = sorted((r.week, r.position, r.term, r.posts, r.share, r.previous_share) for r in rising_terms(posts).collect())
    assert got == [(day(7), 1, "art", 2, 1.0, 0.0), (day(7), 2, "and", 1, 0.5, 0.0)]


def test_user_checks_do_not_stop_each_other(spark, scratch):
    checks = {
        "no_such_table": {"rows": "SELECT 1"},
        "crypto_data": {
            "broken": "SELECT count(nothing) FROM crypto_data",
            "fails_late": "SELECT max(CAST(id AS INT)) FROM crypto_data",
            "text": "SELECT 'fine'",
            "none": "SELECT id FROM crypto_data WHERE false",
            "negative": "SELECT -2.5",
            "rows": "SELECT count(*) > 0 FROM crypto_data",
        },
    }
    got = user_check_run(spark, folder("sf0.001"), checks, log_dir=f"{scratch}/log").collect()
    figures = [(r.check_name.removeprefix("sql_check_"), r.status, r.metric_value) for r in got]
    assert figures == [
        ("table_exists", "FAIL", 0), ("table_exists", "PASS", 1), ("broken", "WARNING", None), ("fails_late", "WARNING", None),
        ("text", "WARNING", 0), ("none", "WARNING", 0), ("negative", "FAIL", -2.5), ("rows", "PASS", 1)]
    assert "nothing" in got[2].message
    assert spark.read.parquet(f"{scratch}/log").count() == len(got)
