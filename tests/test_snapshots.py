"""Snapshot upserts: the merge rule, replays, split batches and repair."""

import datetime as dt
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.sources import snapshots as SN
from tidewatch.sources import warehouse as W

SPEC = SN.SnapshotSpec("t", ("id", "run_date", "title", "score"), fixed=("title",))
LAST_SPEC = SN.SnapshotSpec("t", ("id", "run_date", "title", "score"), fixed=("title",), fixed_from_last=True)
SCHEMA = "id string, run_date date, title string, score int, fetched_at timestamp_ntz, page_id bigint, record_index int"
D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
T0 = dt.datetime(2026, 12, 1, 8, 0, 0)


def _table(spark, path):
    return sorted(tuple(r) for r in SN.read_snapshots(spark, path, SPEC).collect())


def test_key_in_both_keeps_fixed_and_takes_nulls(spark, scratch):
    path = f"{scratch}/t"
    SN.initialize(spark, spark.createDataFrame([("a", D1, "x", 1)], "id string, run_date date, title string, score int"),
                  path, SPEC)
    batch = spark.createDataFrame([("a", D1, "y", None, T0, 1, 0), ("a", D2, "y", 3, T0, 1, 1)], SCHEMA)
    SN.upsert(spark, path, batch, SPEC)
    want = [("a", D1, "x", None), ("a", D2, "y", 3)]
    assert _table(spark, path) == want
    SN.upsert(spark, path, batch, SPEC)  # a replay changes nothing
    assert _table(spark, path) == want


def _model(target, records, spec):
    """Dictionary model of the merge rule."""
    out = {k: dict(v, origin="target") for k, v in target.items()}
    by_key = {}
    for r in sorted(records, key=lambda r: r["order"]):
        by_key.setdefault((r["id"], r["run_date"]), []).append(r)
    for key, recs in by_key.items():
        first = recs[-1] if spec.fixed_from_last else recs[0]
        last = recs[-1]
        if key in out:
            out[key]["score"] = last["score"]
        else:
            out[key] = {"title": first["title"], "score": last["score"]}
    return sorted((k[0], k[1], v["title"], v["score"]) for k, v in out.items())


def _random_records(rng, n):
    recs = []
    for i in range(n):
        recs.append({
            "id": rng.choice("abcde"), "run_date": rng.choice([D1, D2]),
            "title": rng.choice(["p", "q", "r", None]), "score": rng.choice([1, 2, 3, None]),
            "order": (T0 + dt.timedelta(minutes=rng.randint(0, 50)), rng.randint(1, 4), i),
        })
    return recs


def _frame(spark, recs):
    rows = [(r["id"], r["run_date"], r["title"], r["score"], *r["order"]) for r in recs]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_matches_model_for_any_split_and_order(spark, scratch):
    rng = random.Random(7)
    target = {("a", D1): {"title": "old", "score": 9}, ("e", D2): {"title": "keep", "score": 5}}
    target_df = spark.createDataFrame([(k[0], k[1], v["title"], v["score"]) for k, v in target.items()],
                                      "id string, run_date date, title string, score int")
    for spec in (SPEC, LAST_SPEC):
        for trial in range(3):
            recs = _random_records(rng, 30)
            want = _model(target, recs, spec)
            whole = f"{scratch}/whole-{spec.fixed_from_last}-{trial}"
            SN.initialize(spark, target_df, whole, spec)
            SN.upsert(spark, whole, _frame(spark, recs), spec)
            assert _table(spark, whole) == want
            split = f"{scratch}/split-{spec.fixed_from_last}-{trial}"
            SN.initialize(spark, target_df, split, spec)
            shuffled = recs[:]
            rng.shuffle(shuffled)
            parts = [shuffled[:7], shuffled[7:19], shuffled[19:]]
            for part in parts + [parts[1]]:  # the last one is a replay
                SN.upsert(spark, split, _frame(spark, part), spec)
            assert _table(spark, split) == want


@pytest.mark.parametrize("stop", ["staging", "replacing", "moving away", "moving in", "marking", "deleting", "half deleted"])
def test_an_upsert_that_stops_anywhere_loses_nothing(spark, scratch, monkeypatch, stop):
    path = f"{scratch}/t"
    old = [(k, d, "x", 1) for k in "abcdefgh" for d in (D1, D2)]
    SN.initialize(spark, spark.createDataFrame(old, "id string, run_date date, title string, score int"), path, SPEC)
    batch = spark.createDataFrame([("a", D1, "y", 5, T0, 1, 0), ("n", D1, "new", 6, T0, 1, 1), ("b", D2, "z", 7, T0, 1, 2)], SCHEMA)

    def broken(*args, **kwargs):
        raise InterruptedError(stop)

    def half(spark, staged):
        for file in list(pathlib.Path(staged).rglob("*.parquet"))[1:] + [pathlib.Path(staged, "_SUCCESS")]:
            file.unlink()
        broken()

    touch, move = W.touch, W._move

    def second_move(spark, source, target):
        if (W.REPLACED in target) == (stop == "moving away") and D2.isoformat() in target:
            broken()
        move(spark, source, target)

    with monkeypatch.context() as m:
        if stop == "staging":
            m.setattr(W, "touch", broken)
        elif stop == "replacing":
            m.setattr(W, "_apply_staged", broken)
        elif stop.startswith("moving"):
            m.setattr(W, "_move", second_move)
        elif stop == "marking":
            m.setattr(W, "touch", lambda spark, path: broken() if path.endswith(W.APPLIED) else touch(spark, path))
        else:
            m.setattr(W, "_delete_own", half if stop == "half deleted" else broken)
        with pytest.raises(InterruptedError):
            SN.upsert(spark, path, batch, SPEC)
    SN.upsert(spark, path, batch, SPEC)  # the next run
    changed = {("a", D1): ("a", D1, "x", 5), ("n", D1): ("n", D1, "new", 6), ("b", D2): ("b", D2, "x", 7)}
    assert _table(spark, path) == sorted({**{r[:2]: r for r in old}, **changed}.values())
    assert W.repair(spark, path, "run_date") == 0


def test_a_null_id_is_a_key_like_any_other(spark, scratch):
    path = f"{scratch}/t"
    SN.initialize(spark, spark.createDataFrame([("a", D1, "x", 1)], "id string, run_date date, title string, score int"), path, SPEC)
    batch = spark.createDataFrame([(None, D1, "no id", 3, T0, 1, 0)], SCHEMA)
    for _ in range(2):
        SN.upsert(spark, path, batch, SPEC)
        rows = {tuple(r) for r in SN.read_snapshots(spark, path, SPEC).collect()}
        assert rows == {("a", D1, "x", 1), (None, D1, "no id", 3)}


def test_repeated_rejects_are_stored_once(spark, scratch):
    rows = [("posts", 1, None, "shape"), ("posts", 1, None, "shape"), ("posts", 2, 0, "missing_field")]
    rejects = spark.createDataFrame(rows, "source string, page_id long, record_index int, reason string")
    for _ in range(2):
        W.append_new_rows(spark, rejects, f"{scratch}/q")
        assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_upsert_by_key_keeps_first_timestamp(spark, scratch):
    path = f"{scratch}/summary"
    first = spark.createDataFrame([(D1, 1, T0), (D2, 2, T0)], "d date, n int, ts timestamp_ntz")
    later = spark.createDataFrame([(D2, 7, T0 + dt.timedelta(days=1))], "d date, n int, ts timestamp_ntz")
    W.upsert_by_key(spark, path, first, "d", keep_first=("ts",))
    out = W.upsert_by_key(spark, path, later, "d", keep_first=("ts",))
    assert sorted(tuple(r) for r in out.select("d", "n", "ts").collect()) == [(D1, 1, T0), (D2, 7, T0)]
    again = W.upsert_by_key(spark, path, later, "d", keep_first=("ts",))
    assert sorted(tuple(r) for r in again.select("d", "n", "ts").collect()) == [(D1, 1, T0), (D2, 7, T0)]


def test_global_position_matches_row_number(spark):
    from pyspark.sql import Window

    from tidewatch.operators.ranking import global_position

    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 3, 50]), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, rank int, v double").repartition(5)
    order = [F.col("rank").asc_nulls_last(), F.col("k").asc()]
    got = sorted((r.k, r.position) for r in global_position(df, order).collect())
    want = sorted((r.k, r.position) for r in df.withColumn("position", F.row_number().over(
        Window.orderBy(*order))).collect())
    assert got == want
