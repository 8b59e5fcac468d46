import datetime as dt
import random

import numpy as np

from tidewatch.operators import sketches as SK
from tidewatch.sources import warehouse as W


def day(n):
    return dt.date(2026, 10, 1) + dt.timedelta(n)


def exact_gap(one, other):
    points = np.unique(np.concatenate([one, other]))
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    return np.abs(share(one) - share(other)).max()


def test_drift_is_close_to_the_exact_gap(spark):
    draw = np.random.default_rng(5)
    values = {n: draw.normal(n // 4, 1 + n % 3, 3000) if n % 2 else draw.integers(0, 3 + n, 3000) * 1.0 for n in range(9) if n != 4}
    values[20] = np.array([1.0])
    rows = [(day(n), float(v), None) for n, vs in values.items() for v in vs] + [(day(2), None, None), (day(30), None, 1.0)]
    df = spark.createDataFrame(rows, "run_date date, v double, w double").repartition(7)
    found = {(r.measure, r.run_date): r for r in SK.value_drift(SK.value_sketches(df, ["v", "w"]), days=5).collect()}
    assert found.keys() == {("v", day(n)) for n in values} | {("w", day(30))}
    for n, vs in values.items():
        row, earlier = found["v", day(n)], [values[m] for m in range(n - 5, n) if m in values]
        assert (row.records, row.previous_records) == (len(vs), sum(map(len, earlier)))
        if earlier:
            assert abs(row.drift - exact_gap(vs, np.concatenate(earlier))) <= 0.02
            assert row.status == ("WARNING" if row.drift > 0.1 else "PASS")
        else:
            assert row.drift is None and row.status == "PASS"


def test_active_authors_of_any_period(spark):
    draw = random.Random(2)
    rows = [(day(d), draw.choice(["a", "b", None]), draw.choice([f"user {i}" for i in range(400)] + ["[deleted]", None]), draw.random() < 0.5)
            for d in (0, 1, 2, 5, 9) for _ in range(500)] + [(day(12), "a", "user 1", False), (day(12), "a", "user 1", None)]
    posts = spark.createDataFrame(rows, "run_date date, subreddit string, author string, ai_related boolean")
    periods = (1, 3, 10)
    want = {}
    for end in {r[0] for r in rows}:
        for days in periods:
            active = [(c, a) for d, c, a, flag in rows if flag and a not in (None, "[deleted]") and 0 <= (end - d).days < days]
            want["site", "", end, days] = len({a for _, a in active})
            for c in {c for c, _ in active if c}:
                want["community", c, end, days] = len({a for x, a in active if x == c})
    got = {tuple(r)[:4]: r.active_authors for r in SK.active_authors(SK.author_sketches(posts), periods).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_stored_days_are_not_read_again(spark, scratch):
    first = spark.createDataFrame([(day(n), float(n)) for n in range(3)], "run_date date, v double")
    sketch = lambda df: SK.value_sketches(df, ["v"])
    SK.add_new_days(spark, f"{scratch}/s", first, sketch)
    later = spark.createDataFrame([(day(n), 9.0) for n in range(4) for _ in range(2)], "run_date date, v double")
    SK.add_new_days(spark, f"{scratch}/s", later, sketch)
    assert sorted((r.run_date, r.records) for r in W.read_table(spark, f"{scratch}/s").collect()) == [(day(0), 1), (day(1), 1), (day(2), 1), (day(3), 2)]
