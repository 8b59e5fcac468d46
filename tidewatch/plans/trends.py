"""Drifting values, active authors, reposted stories and turning points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import series as S
from tidewatch.operators import sketches as SK
from tidewatch.operators.stories import reposted
from tidewatch.operators.turning_points import turning_points
from tidewatch.plans import common as C
from tidewatch.plans import series as SP
from tidewatch.plans.quality import new_log
from tidewatch.session import work_dir
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

MEASURES = {
    T.POSTS: ("score", "num_comments"),
    T.REPOS: ("stars", "forks", "open_issues"),
    T.COINS: ("current_price", "volume_24h", "price_change_24h"),
}


def value_drift_monitor(spark: SparkSession, folder: str, sketches: str | None = None, log_dir: str | None = None,
                        days: int = 30, limit: float = 0.1) -> DataFrame:
    """Warn when a day's values no longer look like those of the month before.

    Days without a sketch under ``sketches`` are read and added; no other records
    are. Every result goes to the quality log, at the end of its day.
    """
    store = sketches or work_dir(spark, "value-sketches")
    parts = {name: SK.add_new_days(spark, f"{store}/{name}", T.read_table(spark, folder, name), lambda df, m=measures: SK.value_sketches(df, m))
             for name, measures in MEASURES.items()}
    found = W.stored(SK.value_drift(SK.stacked(parts), days, limit), "value-drift")
    at = F.timestamp_add("SECOND", F.lit(86399), F.col("run_date").cast("timestamp_ntz"))
    rows = found.select("table_name", F.concat(F.lit("value_drift_"), "measure").alias("metric_name"), F.col("drift").alias("metric_value"),
                        F.lit(limit).alias("threshold_value"), "status", at.alias("check_timestamp"), F.col("run_date").alias("check_date"))
    W.append_rows(rows.repartition("check_date"), log_dir or new_log(spark), "check_date")
    return found


def active_authors_by_period(spark: SparkSession, folder: str, periods: Sequence[int] = (1, 7, 30), sketches: str | None = None) -> DataFrame:
    """Distinct authors of AI posts in the days, weeks and months that end with each
    run date, site-wide and per community. With the same ``sketches`` again, other
    periods are answered without reading the posts."""
    store = sketches or work_dir(spark, "author-sketches")
    return SK.active_authors(SK.add_new_days(spark, f"{store}/authors", C.posts(spark, folder, sentiment=False), SK.author_sketches), periods)


def reposted_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the wider crawl whose story was posted more than once, with the
    story's earliest post, so that one piece of news isn't taken for ten."""
    return reposted(T.read_table(spark, folder, "story_posts"))


def activity_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """When interest in AI turned: the daily AI counts of each source and each
    community, split into periods of steady trend."""
    counts = W.stored(SP.daily_ai_counts(spark, folder), "daily-counts")
    named = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for name, c in zip(("posts", "repos", "coins"), S.COUNT_COLS))))
    sources = counts.select(F.lit("source").alias("kind"), F.col("analysis_date").alias("date"), named.alias("of")).select("kind", "of.name", "date", "of.value")
    posts = C.posts(spark, folder, sentiment=False).where("subreddit is not null")
    flagged = posts.groupBy(F.col("subreddit").alias("name"), F.col("run_date").alias("date")).agg(F.count_if("ai_related").alias("value"))
    flagged = W.stored(flagged, "community-counts")
    # every community has every date; there is one per day
    dates = F.array(*(F.lit(r[0]) for r in counts.select("analysis_date").where("analysis_date is not null").collect())).cast("array<date>")
    grid = flagged.select("name").distinct().select("name", F.explode(dates).alias("date"), F.lit(0).alias("value"))
    communities = grid.unionByName(flagged).groupBy("name", "date").agg(F.sum("value").alias("value"))
    return turning_points(sources.unionByName(communities.select(F.lit("community").alias("kind"), "name", "date", "value")))
