"""Words that posts newly talk about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import tokens
from tidewatch.session import shared_dir

LEAST_CHARS = 3
# Stands for the post itself among its terms, so that posts are counted along with them.
_POST = ""


def rising_terms(posts: DataFrame, k: int = 20) -> DataFrame:
    """Per Monday-start week the ``k`` title terms whose share of AI-related posts
    grew most over the calendar week before.

    A post counts once, by its earliest snapshot. Terms are counted in one pass and
    kept in a checkpoint; after that, rows grow with the vocabulary and not with
    the posts. The limit of ``k`` is applied before each week's terms are gathered.
    """
    earliest = posts.where("run_date is not null").groupBy("id").agg(F.min(F.struct("run_date", "title", "ai_related")).alias("row"))
    counted = earliest.where("row.ai_related").select("row.*")
    words = F.filter(tokens(F.lower("title")), lambda word: F.char_length(word) >= LEAST_CHARS)
    found = F.array_append(F.coalesce(F.array_distinct(words), F.array().cast("array<string>")), F.lit(_POST))
    week = F.to_date(F.date_trunc("week", "run_date")).alias("week")
    counts = counted.select(week, F.explode(found).alias("term")).groupBy("week", "term").agg(F.count(F.lit(1)).alias("posts"))
    shared_dir(posts.sparkSession)
    counts = counts.checkpoint()

    totals = counts.where(F.col("term") == _POST)
    this_week = totals.select("week", F.col("posts").alias("total"))
    week_before = totals.select(F.date_add("week", 7).alias("week"), F.col("posts").alias("previous_total"))
    last = F.lag(F.struct("week", "posts")).over(Window.partitionBy("term").orderBy("week"))
    terms = counts.where(F.col("term") != _POST).withColumn("last", last)
    # One row per week.
    terms = terms.join(F.broadcast(this_week), "week").join(F.broadcast(week_before), "week")
    previous = F.when(F.col("last.week") == F.date_sub("week", 7), F.col("last.posts")).otherwise(0)
    shares = terms.select("week", "term", "posts", (F.col("posts") / F.col("total")).alias("share"),
                          (previous / F.col("previous_total")).alias("previous_share"))
    grown = shares.withColumn("growth", F.col("share") - F.col("previous_share")).where("growth > 0")
    order = Window.partitionBy("week").orderBy(F.round("growth", 9).desc(), "term")
    return grown.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
