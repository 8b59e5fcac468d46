"""The daily summary from stored moments: one small row per source and run date.

A moment holds the counts and the exact sum from which a day's figures follow.
Moments of parts of a day add up, so reloading a date reads that date only, and
the summary of the whole history is rebuilt from a few rows per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import series as S
from tidewatch.operators.enrich import ts
from tidewatch.sources import warehouse as W

#: Per source: what is averaged over flagged rows, and the summary's columns.
SOURCES = {
    "posts": ("sentiment_score", S.COUNT_COLS[0], "avg_reddit_sentiment"),
    "repos": ("stars", S.COUNT_COLS[1], "avg_github_stars"),
    "coins": ("price_change_24h", S.COUNT_COLS[2], "avg_crypto_price_change"),
}
_ADDED = ("records", "flagged", "measured", "total")


def daily_moments(df: DataFrame, source: str, flag: str = "ai_related") -> DataFrame:
    """Rows (source, run_date, records, flagged, measured, total): all rows, flagged
    rows, and the number and sum of the measure's values among the flagged."""
    flagged = F.coalesce(F.col(flag), F.lit(False))
    measure = F.when(flagged, F.col(SOURCES[source][0]).cast("decimal(26,12)"))
    return df.groupBy(F.lit(source).alias("source"), "run_date").agg(
        F.count("*").alias("records"), F.count_if(flagged).alias("flagged"), F.count(measure).alias("measured"),
        F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(38,12)").alias("total"))


def merged(moments: DataFrame) -> DataFrame:
    """Moments of parts of the same source and date as one."""
    return moments.groupBy("source", "run_date").agg(*(F.sum(c).cast(moments.schema[c].dataType).alias(c) for c in _ADDED))


def refresh_moments(spark: SparkSession, table: str, sources: dict[str, DataFrame], dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Take the moments of ``dates`` (all dates if None) anew from ``sources`` and
    store them in ``table``. Other dates are neither read nor changed, and a date
    that has lost all its rows counts none. Returns the stored moments."""
    if dates is not None:
        sources = {name: df.where(F.col("run_date").isin(list(dates))) for name, df in sources.items()}
    found = reduce(DataFrame.unionByName, [daily_moments(df, name) for name, df in sources.items()])
    if dates is not None:
        none = [(name, date, 0, 0, 0) for name in sources for date in dates]
        found = merged(found.unionByName(spark.createDataFrame(none, "source string, run_date date, records long, flagged long, measured long")
                                         .withColumn("total", F.lit(0).cast("decimal(38,12)"))))
    keyed = found.where("run_date is not null").withColumn("part", F.concat_ws("/", "source", "run_date"))
    return W.upsert_by_key(spark, table, keyed, "part").drop("part")


def summary_of_moments(moments: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """The daily summary, as :func:`tidewatch.operators.series.daily_summary` builds
    it from the records themselves."""
    def of(source: str, value: Column) -> Column:
        return F.max(F.when(F.col("source") == source, value))

    mean = F.when(F.col("measured") > 0, F.col("total").cast("double") / F.col("measured"))
    days_seen = moments.where("records > 0").groupBy(F.col("run_date").alias("analysis_date")).agg(
        *(F.coalesce(of(source, F.col("flagged")), F.lit(0)).cast("int").alias(count) for source, (_, count, _) in SOURCES.items()),
        *(of(source, mean).alias(average) for source, (_, _, average) in SOURCES.items()))
    return S.trailing_correlations(days_seen, days).withColumn("analysis_timestamp", ts(as_of)).select(*S.SUMMARY_COLS)
