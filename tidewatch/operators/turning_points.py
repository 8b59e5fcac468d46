"""Turning points: daily series cut into periods of steady trend.

Each period has a least-squares line of its own, and a cut must pay for itself: the
cheapest sum of squared errors plus a charge per period wins. Dynamic programming
over the possible cuts finds it exactly. A task gets one series at a time, which has
one number per date, and Spark deals out the series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fewest dates of a period.
LEAST_DATES = 7
#: What a period costs, as a share of the series' squared deviation from its mean.
CHARGE = 0.05
#: Costs that differ by a smaller share of that deviation are equal.
EQUAL = 1e-9


def _lines(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the line through the dates i to j - 1, for all i < j.
    Whole numbers keep the sums exact."""
    n = len(values)
    y, x = np.array(values, object), np.array(range(n), object)
    sums = [np.concatenate([[0], np.cumsum(s)]) for s in (x, y, x * x, x * y, y * y)]
    errors, slopes = np.full((n + 1, n + 1), np.inf), np.full((n + 1, n + 1), np.nan)
    for i in range(n):
        size = np.array(range(1, n - i + 1), object)
        sx, sy, sxx, sxy, syy = (s[i + 1 :] - s[i] for s in sums)
        xx, xy, yy = size * sxx - sx * sx, size * sxy - sx * sy, size * syy - sy * sy
        errors[i, i + 1] = 0
        errors[i, i + 2 :] = ((xx * yy - xy * xy)[1:] / (xx * size)[1:]).astype(float)
        slopes[i, i + 2 :] = (xy[1:] / xx[1:]).astype(float)
    return errors, slopes


def steady_periods(values: list[int], least: int = LEAST_DATES, charge: float = CHARGE) -> list[tuple[int, int, float]]:
    """(start, end, slope) of each period, ``end`` exclusive. Of equally good splits,
    the one with fewer periods wins, then the one with the earlier cuts."""
    n = len(values)
    errors, slopes = _lines(values)
    deviation = (n * sum(v * v for v in values) - sum(values) ** 2) / n
    if n < 2 * least or not deviation:
        return [(0, n, slopes[0, n])]
    allowed = np.where(np.subtract.outer(np.arange(n + 1), np.arange(n + 1)).T >= least, errors, np.inf)
    rest = [np.full(n + 1, np.inf)]  # per number of periods: the least error from a date to the end
    rest[0][n] = 0
    for _ in range(n // least):
        rest.append((allowed + rest[-1]).min(axis=1))
    totals = [r[0] + k * charge * deviation for k, r in enumerate(rest)]
    limit = min(totals) + EQUAL * deviation
    count = next(k for k, total in enumerate(totals) if total <= limit)
    left, start, found = limit - count * charge * deviation, 0, []
    for k in range(count - 1, -1, -1):
        end = int(np.flatnonzero(allowed[start] + rest[k] <= left)[0])
        found.append((start, end, slopes[start, end]))
        left, start = left - allowed[start, end], end
    return found


def turning_points(series: DataFrame) -> DataFrame:
    """Rows (kind, name, period, start_date, end_date, days, slope) for a table of
    series (kind, name, date, value) with whole numbers. Gaps between dates count
    as one step."""

    def split(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("date", ignore_index=True)
        rows = [(one.kind[0], one.name_[0], k, one.date[a], one.date[b - 1], b - a, slope) for k, (a, b, slope) in enumerate(steady_periods(one.value.tolist()), 1)]
        return pd.DataFrame(rows, columns=["kind", "name", "period", "start_date", "end_date", "days", "slope"])

    schema = "kind string, name string, period int, start_date date, end_date date, days int, slope double"
    found = series.select("kind", F.col("name").alias("name_"), "date", F.col("value").cast("long")).groupBy("kind", "name_").applyInPandas(split, schema)
    return found.withColumn("slope", F.round(F.nanvl("slope", F.lit(None).cast("double")), 6))
