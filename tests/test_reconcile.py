import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.digests import row_hash
from tidewatch.operators.comparison import compare_snapshots
from tidewatch.operators.reconcile import Ranges, checksum_tree, differing_ranges, reconcile, rows_within
from tidewatch.plans.restore import compare_restored

SCHEMA = "id string, run_date date, text string, seen timestamp_ntz, tags array<string>, n int"
DAY = dt.date(2026, 12, 1)
NOON = dt.datetime(2026, 12, 1, 12)


def rows(n):
    return [(f"r{i}", DAY + dt.timedelta(i % 20), "x" * (i % 3), NOON, ["a", None][: i % 3], i) for i in range(n)]


def by_key(table):
    found = {}
    for row in table:
        found.setdefault(row[:2], []).append(row[2:])
    return {key: sorted(values, key=repr) for key, values in found.items()}


def full_join(one, other):
    """The differences by comparing all keys."""
    a, b = by_key(one), by_key(other)
    kinds = {k: "missing" if k not in b else "extra" if k not in a else "changed" for k in {*a, *b} if a.get(k) != b.get(k)}
    return {(*k, kind) for k, kind in kinds.items()}


def damaged(table, seed):
    draw = random.Random(seed)
    other = [list(r) for r in table]
    for row in draw.sample(other, 12):
        change = draw.randrange(5)
        if change == 0:
            row[2] = None if row[2] == "" else ""
        elif change == 1:
            row[3] = row[3] + dt.timedelta(microseconds=1)
        elif change == 2:
            row[4] = [*row[4], None]
        elif change == 3:
            row[0] = None
        else:
            row[5] = None
    other = [tuple(r) for r in other]
    draw.shuffle(other)
    return other[5:] + [("new", DAY, "", NOON, None, 1), ("new", None, "", NOON, None, 1)] + other[9:10]


@pytest.mark.parametrize("ranges", [Ranges(("id", "run_date"), "run_date", 0), Ranges(("run_date", "id"), "run_date", 2), Ranges(("id", "run_date"), None, 3)])
def test_differences_equal_a_full_join(spark, ranges):
    one = rows(400) + rows(3) + [(None, None, None, None, None, None)]
    other = damaged(one, ranges.levels)
    a, b = spark.createDataFrame(one, SCHEMA), spark.createDataFrame(other, SCHEMA)
    shuffled = b.select(*reversed(b.columns))
    got = {(r.id, r.run_date, r.difference) for r in reconcile(a, shuffled, ranges).collect()}
    assert got == full_join(one, other)
    back = {(r.id, r.run_date, r.difference) for r in reconcile(b, a, ranges).collect()}
    assert back == full_join(other, one)


def test_few_rows_are_read_where_few_differ(spark, scratch):
    ranges = Ranges(("id", "run_date"), "run_date", 1)
    one = rows(4000)
    spark.createDataFrame(one, SCHEMA).write.partitionBy("run_date").parquet(f"{scratch}/one")
    a = spark.read.parquet(f"{scratch}/one")
    b = a.withColumn("n", F.when(F.col("id") != "r7", F.col("n")))
    tree = checksum_tree(a, ranges)
    found = differing_ranges(tree, checksum_tree(b, ranges), ranges)
    assert found.count() == 1
    near = rows_within(a, found, ranges)
    assert "PartitionFilters: [isnotnull(run_date" in near._jdf.queryExecution().toString()
    assert 1 <= near.count() < 20
    assert [tuple(r) for r in reconcile(a, b, ranges, original_tree=tree).collect()] == [("r7", DAY + dt.timedelta(7), "changed")]
    assert reconcile(a, a, ranges).count() == 0
    assert reconcile(a.limit(0), a, ranges).count() == 4000


def test_hash_tells_null_from_every_value(spark):
    schema = "a string, b array<string>, c struct<x:int,y:int>, d map<string,int>"
    values = [
        (None, None, None, None), ("", None, None, None), (None, [], None, None), (None, [None], None, None), (None, [None, None], None, None),
        (None, ["x", None], None, None), (None, [None, "x"], None, None), (None, None, (None, None), None), (None, None, (1, None), None),
        (None, None, (None, 1), None), (None, None, None, {}), (None, None, None, {"a": None}), (None, None, None, {"a": 1}),
    ]
    df = spark.createDataFrame(values, schema)
    hashes = [r[0] for r in df.select(row_hash(df.schema, df.columns)).collect()]
    assert len(set(hashes)) == len(values)


def test_snapshots_differ_by_a_microsecond(spark):
    day = lambda n: dt.date(2026, 12, n)
    rows = [("a", day(1), NOON.replace(microsecond=123456)), ("a", day(2), NOON.replace(microsecond=123999)), ("b", day(1), NOON), ("b", day(2), NOON)]
    got = compare_snapshots(spark.createDataFrame(rows, "id string, run_date date, created timestamp_ntz"), "t").collect()
    assert [(r.records, r.changed) for r in got] == [(2, 1)]


def test_restored_tables_are_logged(spark, scratch):
    one = rows(100)
    a = spark.createDataFrame(one, SCHEMA)
    tables = {"few": (a, a.where("id != 'r3'")), "many": (a, a.where("n > 9"))}
    found = compare_restored(spark, tables, log_dir=f"{scratch}/log")
    assert found.columns == ["table_name", "id", "run_date", "difference"] and found.count() == 11
    log = {r.table_name: (r.metric_value, r.status) for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log == {"few": (1.0, "PASS"), "many": (10.0, "WARNING")}
