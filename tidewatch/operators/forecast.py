"""Short forecasts of daily counts, each with the error it had on held-out days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days of history that a forecast may look at. The first repeats the latest value.
SPANS = (1, 3, 7, 14, 28)


def _lines() -> Column:
    """Each method as a line through the days up to a date: flat, or by least squares."""
    methods = []
    for span in SPANS:
        w = Window.partitionBy("source").orderBy("d").rangeBetween(1 - span, 0)
        level, middle = F.avg("n").over(w), F.avg("d").over(w)
        methods.append((f"mean of {span} days", level, F.lit(0.0), middle))
        if span >= 7:
            slope = F.regr_slope(F.col("n"), F.col("d").cast("double")).over(w)
            methods.append((f"line through {span} days", level, F.coalesce(slope, F.lit(0.0)), middle))
    return F.array(*(
        F.struct(F.lit(i).alias("rank"), F.lit(name).alias("method"), level.alias("level"), slope.alias("slope"), middle.alias("middle"))
        for i, (name, level, slope, middle) in enumerate(methods)))


def forecast_counts(daily: DataFrame, days: int = 7, held_out: int = 14) -> DataFrame:
    """The next ``days`` values of each source in ``daily`` (source, day, n), which
    holds one row per source and day.

    For each distance ahead, the method is the one with the least mean absolute
    error on all but the last ``held_out`` days. ``test_error`` is its error on those
    last days, ``naive_error`` that of repeating the latest value; both are NULL if
    the history is too short to tell.
    """
    known = daily.where("day is not null").select("source", F.unix_date("day").alias("d"), F.col("n").cast("double").alias("n"))
    by_day = Window.partitionBy("source").orderBy("d")
    later = F.array(*(
        F.struct(F.lit(i).alias("ahead"), F.max("n").over(by_day.rangeBetween(i, i)).alias("actual")) for i in range(1, days + 1)))
    last = F.max("d").over(Window.partitionBy("source")).alias("last")
    seen = known.select("source", "d", last, _lines().alias("lines"), later.alias("later"))
    tried = seen.select("source", "d", "last", "later", F.explode("lines").alias("m")).select(
        "source", "d", "last", "m.*", F.explode("later").alias("t")).select("*", "t.*")

    guess = F.greatest(F.col("level") + F.col("slope") * (F.col("d") + F.col("ahead") - F.col("middle")), F.lit(0.0))
    miss = F.abs(F.col("actual") - guess)
    tested = F.col("d") + F.col("ahead") > F.col("last") - held_out
    errors = tried.groupBy("source", "ahead", "rank", "method").agg(
        F.max("last").alias("last"),
        F.max(F.when(F.col("d") == F.col("last"), guess)).alias("forecast"),
        F.avg(F.when(~tested, miss)).alias("fit_error"),
        F.avg(F.when(tested, miss)).alias("test_error"))
    order = F.struct(F.coalesce("fit_error", F.lit(float("inf"))), F.col("rank"))
    best = errors.groupBy("source", "ahead").agg(
        F.min_by(F.struct("last", "forecast", "method", "test_error"), order).alias("best"),
        F.max(F.when(F.col("rank") == 0, F.col("test_error"))).alias("naive_error"))
    return best.select(
        "source", F.date_from_unix_date(F.col("best.last") + F.col("ahead")).alias("day"), F.col("best.forecast").alias("forecast"),
        F.col("best.method").alias("method"), F.col("best.test_error").alias("test_error"), "naive_error")
