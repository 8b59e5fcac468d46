"""Aggregations, rankings and rollups over the flagged snapshot tables.

Inputs are snapshot DataFrames that already carry ``ai_related`` (and, for
posts, ``sentiment_score`` where a job needs it). Every aggregate here is a
hash aggregate with a partial (map-side) step, so a hot community, author or
language contributes one partial row per task to the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import SCORE_DECIMAL, mean_score, with_sentiment
from tidewatch.operators.enrich import day, filter_flagged, latest_rows
from tidewatch.operators.ranking import global_position, ranked_page, top_k


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# -- rankings ---------------------------------------------------------------

def top_engagement(posts: DataFrame, k: int = 20, lexicon=None) -> DataFrame:
    """The k flagged posts with the highest score + comments. Given a lexicon,
    sentiment is scored after the selection: k rows instead of every candidate."""
    flagged = posts.where("ai_related").withColumn(
        "engagement", F.col("score").cast("long") + F.col("num_comments").cast("long"))
    order = [F.col("engagement").desc_nulls_first(), F.col("id").asc(), F.col("run_date").asc()]
    best = top_k(flagged, order, k)
    if lexicon is not None:
        best = with_sentiment(best, lexicon)
    return best.select(
        "position", "id", "run_date", "title", "score", "num_comments", "sentiment_score", "subreddit",
        "created_utc")


def trending_posts(posts: DataFrame, as_of: dt.datetime, k: int = 10, lexicon=None) -> DataFrame:
    """Today's k highest-scoring flagged posts (sentiment scored after selection
    when a lexicon is given)."""
    today = posts.where((F.col("run_date") == day(as_of)) & F.col("ai_related"))
    order = [F.col("score").desc_nulls_first(), F.col("id").asc()]
    best = top_k(today, order, k)
    if lexicon is not None:
        best = with_sentiment(best, lexicon)
    return best.select(
        "position", "id", "title", "score", F.round("sentiment_score", 3).alias("sentiment"), "subreddit")


def hottest_repos(repos: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("stars").desc_nulls_first(), F.col("id").asc(), F.col("run_date").asc()]
    return top_k(filter_flagged(repos), order, k).select(
        "position", "id", "run_date", "name", "stars", "language",
        F.left(F.col("description"), F.lit(60)).alias("description_preview"))


def coin_performance(coins: DataFrame) -> DataFrame:
    order = [F.col("market_cap_rank").asc_nulls_last(), F.col("id").asc(), F.col("run_date").asc()]
    flagged = filter_flagged(coins).select(
        "id", "run_date", "name", "symbol", "current_price", "price_change_24h", "market_cap_rank")
    return global_position(flagged, order).select(
        "position", "id", "run_date", "name", "symbol", "current_price", "price_change_24h", "market_cap_rank")


def community_top_posts_page(posts: DataFrame, per_page: int = 50, page: int = 1) -> DataFrame:
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    return ranked_page(posts, ["run_date", "subreddit"], order, per_page, page).select(
        "run_date", "subreddit", "rank", "id", "score", "num_comments")


def repo_stars_page(repos: DataFrame, per_page: int = 30, page: int = 2) -> DataFrame:
    order = [F.col("stars").desc_nulls_last(), F.col("id").asc()]
    return ranked_page(repos, ["run_date"], order, per_page, page).select(
        "run_date", "rank", "id", "full_name", "stars")


def top_coins_by_market_cap(coins: DataFrame, k: int = 200) -> DataFrame:
    order = [F.col("market_cap").desc_nulls_last(), F.col("id").asc()]
    return ranked_page(coins, ["run_date"], order, k, 1, rank="cap_rank").select(
        "run_date", "cap_rank", "id", "market_cap", "market_cap_rank", "current_price")


def recent_checks(checks: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("check_timestamp").desc(), F.col("table_name").asc(), F.col("metric_name").asc(),
             F.col("status").asc(), F.col("metric_value").desc_nulls_last()]
    return top_k(checks, order, k).select(
        "position", "table_name", "metric_name", "metric_value", "threshold_value", "status", "check_timestamp")


# -- popularity -------------------------------------------------------------

def language_popularity(repos: DataFrame, latest_only: bool = False) -> DataFrame:
    """Flagged repositories per language: count, mean and total stars."""
    rows = repos.select("id", "run_date", "ai_related", "language", "stars")
    if latest_only:
        rows = latest_rows(rows, ["id"], ["run_date"])
    agg = (
        filter_flagged(rows, not_null=["language"])
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("repo_count"), F.avg("stars").alias("avg_stars"),
             F.sum("stars").alias("total_stars"))
    )
    return global_position(agg, [F.col("repo_count").desc(), F.col("language").asc()]).select(
        "language", "repo_count", "avg_stars", F.col("total_stars").cast("long"), "position")


def topic_popularity(repos: DataFrame) -> DataFrame:
    """Topics of each flagged repository's latest snapshot, by repository count."""
    latest = latest_rows(repos.select("id", "run_date", "ai_related", "stars", "topics"), ["id"], ["run_date"])
    carried = latest.where("ai_related").select(
        "id", "stars", F.explode(F.array_distinct(F.col("topics"))).alias("topic"))
    agg = carried.where(F.col("topic").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("stars").cast("long").alias("total_stars"))
    return global_position(agg, [F.col("repo_count").desc(), F.col("topic").asc()]).select(
        "topic", "repo_count", "total_stars", "position")


# -- per community / per day ------------------------------------------------

def community_daily_metrics(posts: DataFrame) -> DataFrame:
    return posts.groupBy("run_date", "subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        count_if(F.col("ai_related")).alias("ai_posts"),
        mean_score(F.when(F.col("ai_related"), F.col("sentiment_score"))).alias("avg_ai_sentiment"),
    ).select("run_date", "subreddit", "posts", "ai_posts", "avg_ai_sentiment")


def comment_ratio_by_community(posts: DataFrame, limit: float = 5.0) -> DataFrame:
    scored = F.col("score") > 0
    ratio = F.when(scored & F.col("num_comments").isNotNull(),
                   F.col("num_comments").cast("double") / F.col("score").cast("double"))
    agg = posts.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"), count_if(scored).alias("scored"), F.avg(ratio).alias("mean_ratio"))
    return agg.withColumn("above_limit", F.col("mean_ratio") >= F.lit(limit))


def coin_ai_vs_market_daily(coins: DataFrame) -> DataFrame:
    ai = F.col("ai_related")
    change = F.col("price_change_24h")  # exact decimal means, cast at the end
    agg = coins.groupBy("run_date").agg(
        count_if(ai).alias("ai_coins"),
        count_if(~ai).alias("other_coins"),
        F.avg(F.when(ai, change)).cast("double").alias("ai_avg_change"),
        F.avg(F.when(~ai, change)).cast("double").alias("other_avg_change"),
    )
    return agg.withColumn("spread", F.col("ai_avg_change") - F.col("other_avg_change"))


def daily_new_entities(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source and run date: ids seen, ids seen for the first time, and new ids flagged.

    One aggregate per (id) finds the first run date; a second per (source, run_date)
    counts. Both are partial aggregates, so hot ids and dates stay cheap.
    """
    out = None
    for source, df in tables.items():
        per_key = df.groupBy("id", "run_date").agg(F.max(F.col("ai_related").cast("int")).alias("ai"))
        first = per_key.withColumn("first", F.min("run_date").over(Window.partitionBy("id")))
        counted = first.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("seen"),
            count_if(F.col("run_date") == F.col("first")).alias("new"),
            count_if((F.col("run_date") == F.col("first")) & (F.col("ai") == 1)).alias("new_ai"),
        ).select(F.lit(source).alias("source"), "run_date", "seen", "new", "new_ai")
        out = counted if out is None else out.unionByName(counted)
    return out


def late_rows_by_day(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        delay = F.datediff(F.to_date("extracted_at"), F.col("run_date"))
        counted = df.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("rows"),
            count_if(delay > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
        ).select(F.lit(name).alias("table_name"), "run_date", "rows", "late_rows", "max_delay_days")
        out = counted if out is None else out.unionByName(counted)
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null share of every column of every table, one scan per table."""
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                               for c in df.columns])),
        ).select("table_name", "column_name", "rows", "nulls",
                 (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("null_percentage"))
        out = stacked if out is None else out.unionByName(stacked)
    return out


# -- entity histories -------------------------------------------------------

def latest_post_state(posts: DataFrame) -> DataFrame:
    """Newest snapshot of each post, its first-seen date, snapshot count and score gain."""
    per_id = posts.groupBy("id").agg(
        F.max_by(F.struct("run_date", "title", "score", "num_comments", "subreddit"), F.col("run_date"))
        .alias("last"),
        F.min_by(F.col("score"), F.col("run_date")).alias("first_score"),
        F.min("run_date").alias("first_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return per_id.select(
        "id",
        F.col("last.run_date").alias("run_date"),
        "first_seen",
        "snapshots",
        F.col("last.title").alias("title"),
        F.col("last.score").alias("score"),
        F.col("last.num_comments").alias("num_comments"),
        F.col("last.subreddit").alias("subreddit"),
        (F.col("last.score").cast("long") - F.col("first_score").cast("long")).alias("score_gain"),
    )


def repo_star_gain_top(repos: DataFrame, k: int = 20) -> DataFrame:
    per_id = repos.groupBy("id").agg(
        F.max_by(F.struct("stars", "ai_related", "full_name"), F.col("run_date")).alias("last"),
        F.min_by(F.col("stars"), F.col("run_date")).alias("first_stars"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    gains = per_id.select(
        "id",
        F.col("last.full_name").alias("full_name"),
        "first_stars",
        F.col("last.stars").alias("last_stars"),
        (F.col("last.stars").cast("long") - F.col("first_stars").cast("long")).alias("gain"),
        F.col("last.ai_related").alias("ai_related"),
        "snapshots",
    ).where(F.col("ai_related") & F.col("gain").isNotNull() & (F.col("snapshots") >= 2))
    return top_k(gains, [F.col("gain").desc(), F.col("id").asc()], k).select(
        "position", "id", "full_name", "first_stars", "last_stars", "gain")


def author_ai_activity(posts: DataFrame, k: int = 20) -> DataFrame:
    """Authors with the most distinct flagged posts, with the newest score of each.

    Two partial aggregates: per (author, id) and then per author. A hot author's
    rows collapse to one per post before the second shuffle.
    """
    real = F.col("author").isNotNull() & (F.col("author") != "[deleted]")
    newest = posts.groupBy("id").agg(F.max_by(F.col("score"), F.col("run_date")).alias("newest_score"))
    authored = posts.where(real & F.col("ai_related")).select("author", "id").distinct()
    per_author = authored.join(newest, "id").groupBy("author").agg(
        F.count(F.lit(1)).alias("ai_posts"), F.sum("newest_score").cast("long").alias("total_score"))
    order = [F.col("ai_posts").desc(), F.col("total_score").desc_nulls_last(), F.col("author").asc()]
    return top_k(per_author, order, k).select("position", "author", "ai_posts", "total_score")


# -- today's activity -------------------------------------------------------

def flagged_metrics(df: DataFrame, measure: str, flag: str = "ai_related", by: tuple[str, ...] = (),
                    count_name: str = "count", mean_name: str = "mean") -> DataFrame:
    """Count of flagged rows and the mean of ``measure`` over them (NULLs skipped):
    count 0 and a NULL mean when nothing is flagged. One partial aggregate."""
    flagged = F.coalesce(F.col(flag), F.lit(False))
    return df.groupBy(*by).agg(
        F.count_if(flagged).alias(count_name),
        F.avg(F.when(flagged, F.col(measure))).alias(mean_name),
    )


def ecosystem_health(posts: DataFrame, repos: DataFrame, coins: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Three rows: today's flagged count and rounded mean measure per source."""
    today = day(as_of)

    def one(df: DataFrame, label: str, measure: str, digits: int) -> DataFrame:
        rows = df.where(F.col("run_date") == today)
        return flagged_metrics(rows, measure).select(
            F.lit(label).alias("metric"), "count", F.round("mean", digits).cast("double").alias("avg_value"))

    return (
        one(posts.withColumn("sentiment_score", F.col("sentiment_score").cast(SCORE_DECIMAL)),
            "Reddit AI Activity", "sentiment_score", 3)
        .unionByName(one(repos, "GitHub AI Repos", "stars", 0))
        .unionByName(one(coins, "Crypto AI Projects", "current_price", 2))
    )


def source_record_counts(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    out = None
    for label, df in tables.items():
        counted = df.where(F.col("run_date") == day(as_of)).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(label).alias("source"), "records")
        out = counted if out is None else out.unionByName(counted)
    return out
