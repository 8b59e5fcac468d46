import datetime as dt
import random
from fractions import Fraction

import pytest

from tidewatch.operators.turning_points import steady_periods, turning_points


def error(values):
    n, x = len(values), range(len(values))
    mx, my = Fraction(sum(x), n), Fraction(sum(values), n)
    xx, xy = sum((a - mx) ** 2 for a in x), sum((a - mx) * (b - my) for a, b in zip(x, values))
    return sum((b - my) ** 2 for b in values) - (xy * xy / xx if xx else 0)


def splits(start, n, least):
    if n - start >= least:
        yield [n]
    for cut in range(start + least, n - least + 1):
        for rest in splits(cut, n, least):
            yield [cut, *rest]


def best_split(values, least, charge):
    """The ends of the periods, by trying every split."""
    total = error(values) if len(values) == 1 else sum((v - Fraction(sum(values), len(values))) ** 2 for v in values)
    if len(values) < 2 * least or not total:
        return [len(values)]
    cost = {tuple(s): sum(error(values[a:b]) for a, b in zip([0, *s], s)) + len(s) * Fraction(charge) * total for s in splits(0, len(values), least)}
    least_cost = min(cost.values())
    return list(min((len(s), s) for s, c in cost.items() if c <= least_cost + total / 10**9)[1])


@pytest.mark.parametrize("least", [2, 3, 5])
def test_periods_equal_trying_every_split(least):
    draw = random.Random(least)
    for _ in range(60):
        n, step = draw.randrange(1, 15), draw.choice([1, 1, 4, 1000])
        values = [draw.randrange(3) * step + (i * 3 if i > n // 2 else 0) for i in range(n)]
        assert [end for _, end, _ in steady_periods(values, least, 0.05)] == best_split(values, least, 0.05), values


def test_many_series(spark):
    day = lambda n: dt.date(2026, 12, 1) + dt.timedelta(n * 2)
    bend = [min(i, 20 - i) * 5 for i in range(21)]
    rows = [("source", "bend", day(i), v) for i, v in enumerate(bend)] + [("source", "flat", day(i), 3) for i in range(30)] + [("community", "bend", day(0), 1)]
    got = sorted(map(tuple, turning_points(spark.createDataFrame(rows, "kind string, name string, date date, value int").repartition(3)).collect()))
    assert got[0] == ("community", "bend", 1, day(0), day(0), 1, None)
    assert [r[2:4] + r[5:] for r in got[1:3]] == [(1, day(0), 10, 5.0), (2, day(10), 11, -5.0)]
    assert got[3] == ("source", "flat", 1, day(0), day(29), 30, 0.0)
    assert len(got) == 4
