"""Jobs that continue from their last run end where one run over everything does."""

import datetime as dt
import math
import os
import random

import duckdb
from pyspark.sql import functions as F

import oracle
from conftest import folder
from tidewatch.operators import history as H
from tidewatch.operators import next_scores as N
from tidewatch.plans import followups
from tidewatch.sources import tables as T
from tidewatch.sources.pages import POST_FORMAT, parse_pages
from tidewatch.streaming.rising import follow_scores

START = dt.date(2026, 10, 1)
NOON = dt.datetime(2026, 10, 1, 12)


def day(i):
    return START + dt.timedelta(days=i)


def _write(rows, path, name):
    os.makedirs(path, exist_ok=True)
    duckdb.from_arrow(rows.toArrow()).write_parquet(f"{path}/{name}.parquet")


def test_incidents_equal_a_walk_through_the_results(spark):
    rng = random.Random(5)
    rows = [(t, m, rng.choice(["PASS", "PASS", "WARNING", "FAIL", None]), NOON + dt.timedelta(hours=rng.randrange(40)))
            for t in "ab" for m in "xy" for _ in range(60)]
    expected = []
    for check in sorted({r[:2] for r in rows}):
        by_time = {}
        for r in rows:
            if r[:2] == check:
                by_time.setdefault(r[3], set()).add(r[2])
        lasting = None
        for at, statuses in sorted(by_time.items()):
            if statuses == {"PASS"}:
                if lasting:
                    expected.append((*check, lasting[0], at, *lasting[1:]))
                lasting = None
            else:
                opened, count, worst = lasting or (at, 0, "WARNING")
                lasting = (opened, count + 1, "FAIL" if "FAIL" in statuses else worst)
        if lasting:
            expected.append((*check, lasting[0], None, *lasting[1:]))
    checks = spark.createDataFrame(rows + rows[:50], "table_name string, metric_name string, status string, check_timestamp timestamp_ntz")
    assert oracle.rows_of_spark(H.incidents(checks)) == sorted(expected, key=repr)


def test_each_notice_is_written_once(spark, scratch):
    schema = "table_name string, metric_name string, status string, check_timestamp timestamp_ntz"
    rows = [("a", "x", status, NOON + dt.timedelta(hours=i)) for i, status in enumerate(["PASS", "FAIL", "WARNING", "PASS", "FAIL"])]
    events = []
    for n in (2, 3, 4, 4, 5):
        _write(spark.createDataFrame(rows[:n], schema), f"{scratch}/{n}", "check_history")
        followups.quality_incidents(spark, f"{scratch}/{n}", f"{scratch}/notices")
        events.append([r.event for r in spark.read.parquet(f"{scratch}/notices").orderBy("at").collect()])
    assert events == [["opened"], ["opened"], ["opened", "recovered"], ["opened", "recovered"], ["opened", "recovered", "opened"]]


def test_profile_history_day_by_day_equals_a_rebuild(spark, scratch):
    rng = random.Random(7)
    schema = "id long, run_date date, name string, full_name string, description string, language string, topics array<string>"
    rows = [(i, day(d), "n", "o/n", rng.choice(["", None, "text"]), rng.choice(["C", "C", None]), rng.choice([None, [], ["ai", None], ["ai"]]) if i % 2 else ["ai"])
            for i in range(12) for d in range(14) if rng.random() < 0.8]
    late = {r[:2] for r in rng.sample(rows, 15)}  # these arrive two days after their run date
    for last in (3, 4, 8, 9, 13, 15):
        come = [r for r in rows if r[1] + dt.timedelta(days=2 * (r[:2] in late)) <= day(last)]
        path = f"{scratch}/{last}"
        _write(spark.createDataFrame(come, schema), path, "repo_snapshots")
        got = oracle.rows_of_spark(followups.repo_profile_history(spark, path, f"{scratch}/history"))
        assert got == oracle.rows_of_spark(followups.repo_profile_history(spark, path))
        assert sum(r[4] for r in got) == len(come)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW repo_snapshots AS SELECT * FROM '{path}/repo_snapshots.parquet'")
        assert got == oracle.rows_of_duck(con, followups.REPO_PROFILE_HISTORY_SQL)
    # a stored history isn't read from the snapshots again
    _write(spark.createDataFrame([r for r in rows if r[1] > day(10)], schema), f"{scratch}/recent", "repo_snapshots")
    assert oracle.rows_of_spark(followups.repo_profile_history(spark, f"{scratch}/recent", f"{scratch}/history")) == got


def test_score_forecasts_beat_the_first_score(spark, scratch):
    data = folder("sf0.1")
    rows = followups.next_day_scores(spark, data, f"{scratch}/model").collect()
    log = lambda score: math.log1p(max(score, 0))
    known = [r for r in rows if r.actual is not None]
    error = sum(abs(log(r.predicted) - log(r.actual)) for r in known)
    assert len(known) > 300 and error <= 0.6 * sum(abs(log(r.first_score) - log(r.actual)) for r in known)
    assert all(math.isfinite(r.predicted) for r in rows)
    again = followups.next_day_scores(spark, data, f"{scratch}/model")  # with the saved model
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(spark.createDataFrame(rows, again.schema))


def test_later_snapshots_leave_a_forecast_alone(spark):
    schema = "id string, run_date date, score int, num_comments int"
    past = [(f"p{i}", day(d), 10 * (1 + d), 5) for i in range(40) for d in (0, 1)]
    new = [("a", day(5), 10, 5), ("b", day(5), -3, None), ("c", day(5), None, 1), ("d", day(6), 2_000_000_000, 0)]
    model = N.learn_growth(N.first_snapshots(spark.createDataFrame(past, schema)))
    predict = lambda rows, m: {r.id: (r.first_score, r.predicted, r.actual) for r in N.predict_scores(N.first_snapshots(spark.createDataFrame(rows, schema)), m).collect()}
    got = predict(new, model)
    assert abs(got["a"][1] - 20) < 0.02 and got["a"][2] is None and got["c"][1] is None
    later = predict([*new, ("a", day(6), 500, 9), ("b", day(7), 1, 1)], model)
    assert later["a"] == (10, got["a"][1], 500) and later["b"] == got["b"]
    nothing = N.learn_growth(N.first_snapshots(spark.createDataFrame([], schema)))
    assert {k: v[1] for k, v in predict(new, nothing).items()} == {"a": 10, "b": -3, "c": None, "d": 2_000_000_000}


def test_rising_posts_of_a_landing_table_of_several_files(spark, scratch):
    T.read_table(spark, folder("odd"), T.POST_PAGES).repartition(3).write.parquet(T.table_path(scratch, T.POST_PAGES))
    found = oracle.rows_of_spark(followups.rising_posts_stream(spark, scratch))
    assert found and found == oracle.rows_of_spark(followups.rising_posts_stream(spark, folder("odd")))


def test_rising_posts_do_not_depend_on_the_order_of_landing(spark, scratch):
    pages = spark.read.parquet(f"{folder('odd')}/post_pages.parquet")
    expected = oracle.rows_of_duck(oracle.duck(folder("odd")), followups.RISING_POSTS_STREAM_SQL)
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    # dealt out at random, so most files hold pages older than some that came before
    part = F.xxhash64("page_id") % 4
    for run, parts in enumerate([(0, 1), (2, -1), (3, -2, -3), (0,)]):  # the last one lands again
        for n in parts:
            _write(pages.where(part == n), landing, f"{run}{n}")
        got = follow_scores(spark, landing, store, pages.schema, max_files_per_trigger=1)
    assert oracle.rows_of_spark(got) == expected and expected
    reject = ["source", "page_id", "record_index", "reason"]
    saved = spark.read.parquet(f"{store}/quarantine").select(reject).distinct()
    assert oracle.rows_of_spark(saved) == oracle.rows_of_spark(parse_pages(pages, POST_FORMAT)[1])
