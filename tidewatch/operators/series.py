"""Daily series: the cross-source summary, correlations, trends and insight labels.

Big tables are first reduced to one row per date (and group); the windows and
statistics below run over those reduced rows, whose count is bounded by the
number of days times the number of groups, never by the snapshot volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import SCORE_DECIMAL, mean_score
from tidewatch.operators.analytics import count_if
from tidewatch.operators.enrich import day, ts

COUNT_COLS = ("reddit_ai_posts_count", "github_ai_repos_count", "crypto_ai_projects_count")
CORR_COLS = ("reddit_github_correlation", "reddit_crypto_correlation", "github_crypto_correlation")
# The three pairs of daily counts that are correlated, in report order.
CORR_PAIRS = (
    ("reddit_github_correlation", COUNT_COLS[0], COUNT_COLS[1]),
    ("reddit_crypto_correlation", COUNT_COLS[0], COUNT_COLS[2]),
    ("github_crypto_correlation", COUNT_COLS[1], COUNT_COLS[2]),
)
SUMMARY_COLS = (
    "analysis_date", *COUNT_COLS, "avg_reddit_sentiment", "avg_github_stars", "avg_crypto_price_change",
    *CORR_COLS, "analysis_timestamp",
)
STORED_SUMMARY_COLS = ("analysis_date", *COUNT_COLS, *CORR_COLS, "analysis_timestamp")


# Daily counts in sums of products, which exceed 64 bits.
WHOLE = "decimal(18,0)"


# -- statistics -------------------------------------------------------------

def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
                      min_points: int = 3) -> Column:
    """Pearson's r from running sums. With integer inputs every term up to the
    final square root is exact, so a constant series gives exactly 0 variance and
    a NULL r rather than a rounding artefact. Decimals of 38 digits hold the
    products for any number of rows a table can have."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    return F.when((n >= min_points) & (vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pearson(x: str, y: str, min_points: int = 3) -> Column:
    """Aggregate Pearson's r of two integer columns (NULL below ``min_points`` or
    for a constant series)."""
    xl, yl = F.col(x).cast(WHOLE), F.col(y).cast(WHOLE)
    return pearson_from_sums(
        F.count(F.lit(1)), F.sum(xl), F.sum(yl), F.sum(xl * xl), F.sum(yl * yl), F.sum(xl * yl), min_points)


def with_series_index(df: DataFrame, order_col: str, by: Sequence[str] = (), name: str = "idx") -> DataFrame:
    """Zero-based position of each row in ``order_col`` order within its group."""
    w = Window.partitionBy(*by).orderBy(order_col) if by else Window.orderBy(order_col)
    return df.withColumn(name, F.row_number().over(w) - 1)


def trend_label(slope: Column, digits: int, up: str, down: str) -> Column:
    return F.when(slope.isNull(), F.lit(None).cast("string")).when(
        F.round(slope, digits) > 0, F.lit(up)).otherwise(F.lit(down))


# -- the daily summary ------------------------------------------------------

def _per_date(df: DataFrame, count_col: str, mean_col: str, measure: Column) -> DataFrame:
    return df.groupBy(F.col("run_date").alias("analysis_date")).agg(
        count_if(F.col("ai_related")).alias(count_col),
        F.avg(F.when(F.col("ai_related"), measure)).cast("double").alias(mean_col),
    )


def daily_counts(posts: DataFrame, repos: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per run date of any source: flagged counts and their means.

    Each source is reduced to one row per date, then the three are stacked and
    collapsed, so no join touches the snapshot tables.
    """
    parts = [
        _per_date(posts, COUNT_COLS[0], "avg_reddit_sentiment", F.col("sentiment_score").cast(SCORE_DECIMAL)),
        _per_date(repos, COUNT_COLS[1], "avg_github_stars", F.col("stars")),
        # The decimal mean is exact, so it does not depend on the order rows are summed in.
        _per_date(coins, COUNT_COLS[2], "avg_crypto_price_change", F.col("price_change_24h")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    return stacked.groupBy("analysis_date").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("int").alias(c) for c in COUNT_COLS],
        *[F.max(c).alias(c) for c in ("avg_reddit_sentiment", "avg_github_stars", "avg_crypto_price_change")],
    )


def trailing_correlations(summary: DataFrame, days: int = 30, min_points: int = 3,
                          by: Sequence[str] = ()) -> DataFrame:
    """Add each pair's Pearson r over the rows dated ``analysis_date - days``
    through ``analysis_date`` (within each group of ``by``), rounded to 4
    decimals. One row per date and group, so each ordered window spans at most
    the number of days in the table."""
    w = Window.partitionBy(*by).orderBy(F.unix_date("analysis_date")).rangeBetween(-days, 0)
    out = summary
    for name, x, y in CORR_PAIRS:
        xl, yl = F.col(x).cast(WHOLE), F.col(y).cast(WHOLE)
        r = pearson_from_sums(
            F.count(F.lit(1)).over(w), F.sum(xl).over(w), F.sum(yl).over(w), F.sum(xl * xl).over(w),
            F.sum(yl * yl).over(w), F.sum(xl * yl).over(w), min_points)
        out = out.withColumn(name, F.round(r, 4).cast("decimal(5,4)"))
    return out


def daily_summary(posts: DataFrame, repos: DataFrame, coins: DataFrame, as_of: dt.datetime,
                  days: int = 30) -> DataFrame:
    """The cross-source daily summary (posts need ``ai_related`` and
    ``sentiment_score``; repos and coins ``ai_related``)."""
    summary = trailing_correlations(daily_counts(posts, repos, coins), days)
    return summary.withColumn("analysis_timestamp", ts(as_of)).select(*SUMMARY_COLS)


def visible_from(extracted_at: str = "extracted_at") -> Column:
    """First run date whose end-of-day clock (23:59:59) sees a row loaded at ``extracted_at``."""
    e = F.col(extracted_at)
    d = F.to_date(e)
    end_of_day = F.timestamp_add("SECOND", F.lit(86399), d.cast("timestamp_ntz"))
    return F.when(e <= end_of_day, d).otherwise(F.date_add(d, 1))


def summary_history(posts: DataFrame, repos: DataFrame, coins: DataFrame, days: int = 30,
                    min_points: int = 3) -> DataFrame:
    """The summary row each past run would have produced at its own end of day,
    seeing only rows extracted by then.

    Rows are reduced to counts per (source, run date, first visible run), a grid
    pairs every run with the dates of its trailing window, and running sums over
    the grid give each run's counts and correlations. All of it is bounded by
    days x window x delays, independent of the snapshot volume.
    """
    def reduced(df: DataFrame, count_col: str) -> DataFrame:
        return df.where(F.col("extracted_at").isNotNull()).groupBy(
            F.col("run_date").alias("d"), visible_from().alias("v")).agg(
            count_if(F.col("ai_related")).alias(count_col), F.count(F.lit(1)).alias("_rows"))

    parts = [reduced(posts, COUNT_COLS[0]), reduced(repos, COUNT_COLS[1]), reduced(coins, COUNT_COLS[2])]
    by_visibility = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True).fillna(0, subset=list(COUNT_COLS))
    runs = (posts.select("run_date").unionByName(repos.select("run_date")).unionByName(coins.select("run_date"))
            .distinct().select(F.col("run_date").alias("run")))
    grid = runs.select("run", F.explode(F.sequence(F.date_sub("run", days), F.col("run"))).alias("d"))
    seen = grid.join(by_visibility, "d").where(F.col("v") <= F.col("run")).groupBy("run", "d").agg(
        *[F.sum(c).cast(WHOLE).alias(c) for c in COUNT_COLS], F.sum("_rows").alias("_rows"))
    seen = seen.where(F.col("_rows") > 0)
    pair_cols = []
    for name, x, y in CORR_PAIRS:
        xl, yl = F.col(x), F.col(y)
        pair_cols.append(pearson_from_sums(
            F.count(F.lit(1)), F.sum(xl), F.sum(yl), F.sum(xl * xl), F.sum(yl * yl), F.sum(xl * yl),
            min_points).alias(name))
    corr = seen.groupBy("run").agg(*pair_cols)
    own = seen.where(F.col("d") == F.col("run")).select("run", *COUNT_COLS)
    out = runs.join(own, "run", "left").join(corr, "run", "left")
    return out.select(
        F.col("run").alias("analysis_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in COUNT_COLS],
        *[F.round(F.col(c), 4).cast("decimal(5,4)").alias(c) for c in CORR_COLS],
        F.timestamp_add("SECOND", F.lit(86399), F.col("run").cast("timestamp_ntz")).alias("analysis_timestamp"),
    )


def weekly_trends(summary: DataFrame) -> DataFrame:
    """Mean daily counts and posts-repositories correlation per Monday-start week."""
    weeks = summary.groupBy(F.to_date(F.date_trunc("week", F.col("analysis_date"))).alias("week")).agg(
        F.avg(COUNT_COLS[0]).alias("avg_reddit_posts"),
        F.avg(COUNT_COLS[1]).alias("avg_github_repos"),
        F.avg(COUNT_COLS[2]).alias("avg_crypto_projects"),
        F.avg(F.col("reddit_github_correlation").cast("double")).alias("avg_reddit_github_corr"),
    )
    return weeks.withColumn("position", F.row_number().over(Window.orderBy(F.col("week").desc())))


# -- correlation analysis ---------------------------------------------------

def correlation_insights(rg: Column, rc: Column, gc: Column) -> Column:
    """Rule labels in order; ['weak'] when none fires. NULL correlations fire nothing."""
    labels = F.array_compact(F.array(
        F.when(rg > 0.5, F.lit("strong_positive")),
        F.when(rg < -0.5, F.lit("strong_negative")),
        F.when(rc > 0.3, F.lit("moderate_social_market")),
        F.when(gc > 0.4, F.lit("moderate_dev_market")),
    ))
    return F.when(F.size(labels) == 0, F.array(F.lit("weak"))).otherwise(labels)


def _fmt(fmt: str, value: Column, digits: int) -> Column:
    return F.coalesce(F.format_string(fmt, F.round(value, digits)), F.lit("n/a"))


def correlation_analysis(summary: DataFrame, as_of: dt.datetime, days: int = 30, min_points: int = 3,
                         by: Sequence[str] = ()) -> DataFrame:
    """One row (per group of ``by``): Pearson r of each pair of daily counts over
    the last ``days`` days, each count's least-squares trend, insight labels and
    a text report. Without ``by`` the rows are one per date, so the unpartitioned
    numbering spans at most ``days + 1`` rows."""
    window = summary.where((F.col("analysis_date") >= F.date_sub(day(as_of), days))
                           & (F.col("analysis_date") <= day(as_of)))
    indexed = with_series_index(window.select(*by, "analysis_date", *COUNT_COLS), "analysis_date", by)
    stats = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("data_points"),
        pearson(COUNT_COLS[0], COUNT_COLS[1], min_points).alias("rg"),
        pearson(COUNT_COLS[0], COUNT_COLS[2], min_points).alias("rc"),
        pearson(COUNT_COLS[1], COUNT_COLS[2], min_points).alias("gc"),
        F.regr_slope(F.col(COUNT_COLS[0]).cast("double"), F.col("idx").cast("double")).alias("posts_slope"),
        F.regr_slope(F.col(COUNT_COLS[1]).cast("double"), F.col("idx").cast("double")).alias("repos_slope"),
        F.regr_slope(F.col(COUNT_COLS[2]).cast("double"), F.col("idx").cast("double")).alias("coins_slope"),
    )
    ok = F.col("data_points") >= min_points

    def guarded(c: Column) -> Column:
        return F.when(ok, c)

    out = stats.select(
        *by, "data_points",
        F.when(ok, F.lit("OK")).otherwise(F.lit("Insufficient data")).alias("status"),
        *[guarded(F.col(c)).alias(c) for c in ("rg", "rc", "gc", "posts_slope", "repos_slope", "coins_slope")],
    )
    for src in ("posts", "repos", "coins"):
        out = out.withColumn(f"{src}_trend", guarded(trend_label(F.col(f"{src}_slope"), 6, "Increasing",
                                                                 "Decreasing")))
    out = out.withColumn("insights", F.when(ok, correlation_insights(F.col("rg"), F.col("rc"), F.col("gc")))
                         .otherwise(F.array().cast("array<string>")))
    report = F.concat_ws(
        "\n",
        F.lit("Cross-source correlation analysis"),
        F.format_string("Days analysed: %d", F.col("data_points")),
        F.concat(F.lit("Posts vs repositories: "), _fmt("%.3f", F.col("rg"), 3)),
        F.concat(F.lit("Posts vs coins: "), _fmt("%.3f", F.col("rc"), 3)),
        F.concat(F.lit("Repositories vs coins: "), _fmt("%.3f", F.col("gc"), 3)),
        F.concat(F.lit("Post trend: "), F.coalesce(F.col("posts_trend"), F.lit("n/a")), F.lit(" ("),
                 _fmt("%+.2f", F.col("posts_slope"), 2), F.lit(" per day)")),
        F.concat(F.lit("Repository trend: "), F.coalesce(F.col("repos_trend"), F.lit("n/a")), F.lit(" ("),
                 _fmt("%+.2f", F.col("repos_slope"), 2), F.lit(" per day)")),
        F.concat(F.lit("Coin trend: "), F.coalesce(F.col("coins_trend"), F.lit("n/a")), F.lit(" ("),
                 _fmt("%+.2f", F.col("coins_slope"), 2), F.lit(" per day)")),
        F.concat(F.lit("Insights: "), F.array_join("insights", ", ")),
    )
    report = F.when(ok, report).otherwise(F.format_string(
        "Cross-source correlation analysis\nInsufficient data: %d days", F.col("data_points")))
    return out.withColumn("report", report).select(
        *by, "data_points", "status", "rg", "rc", "gc", "posts_slope", "repos_slope", "coins_slope", "posts_trend",
        "repos_trend", "coins_trend", "insights", "report")


# -- sentiment over time ----------------------------------------------------

def daily_sentiment(posts: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per extraction date over the last ``days`` days (up to ``as_of``): mean
    sentiment, scored posts and flagged posts among them."""
    start = as_of.date() - dt.timedelta(days=days)
    recent = posts.where((F.to_date("extracted_at") >= F.lit(start)) & (F.col("extracted_at") <= ts(as_of))
                         & F.col("sentiment_score").isNotNull())
    return recent.groupBy(F.to_date("extracted_at").alias("day")).agg(
        mean_score(F.col("sentiment_score")).alias("avg_sentiment"),
        F.count(F.lit(1)).alias("post_count"),
        count_if(F.col("ai_related")).alias("ai_post_count"),
    )


def sentiment_insights(mean: Column, slope: Column) -> Column:
    return F.array_compact(F.array(
        F.when(mean > 0.1, F.lit("positive")).when(mean < -0.1, F.lit("negative")).otherwise(F.lit("neutral")),
        F.when(slope > 0.01, F.lit("improving")).when(slope < -0.01, F.lit("declining")),
        F.when((mean > 0.2) & (slope > 0), F.lit("momentum")),
    ))


def sentiment_trend(daily: DataFrame, by: Sequence[str] = (), min_days: int = 2) -> DataFrame:
    """Over daily rows (``day, avg_sentiment, post_count, ai_post_count``): the
    unweighted mean of daily means, its least-squares slope, flagged totals and
    mean posts per day, per group."""
    indexed = with_series_index(daily, "day", by)
    agg = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("avg_sentiment").alias("mean_sentiment"),
        F.regr_slope(F.col("avg_sentiment"), F.col("idx").cast("double")).alias("slope"),
        F.sum("ai_post_count").cast("long").alias("total_ai_posts"),
        F.avg("post_count").alias("posts_per_day"),
    )
    return agg.withColumn("trend", trend_label(F.col("slope"), 6, "Improving", "Declining")).withColumn(
        "_ok", F.col("days") >= min_days)


def sentiment_report(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """One row: the site-wide sentiment trend with insight labels and a report."""
    trend = sentiment_trend(daily, (), min_days)
    # A global aggregate always yields one row, even over no days.
    ok = F.col("_ok")
    out = trend.select(
        F.coalesce(F.col("days"), F.lit(0)).alias("days"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("Insufficient data")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("mean_sentiment", "slope", "trend", "total_ai_posts",
                                                   "posts_per_day")],
    )
    out = out.withColumn("insights", F.when(F.col("status") == "OK", sentiment_insights(
        F.col("mean_sentiment"), F.col("slope"))).otherwise(F.array().cast("array<string>")))
    report = F.concat_ws(
        "\n",
        F.lit("Sentiment impact analysis"),
        F.concat(F.lit("Average sentiment: "), _fmt("%.3f", F.col("mean_sentiment"), 3)),
        F.concat(F.lit("Trend: "), F.coalesce(F.col("trend"), F.lit("n/a")), F.lit(" ("),
                 _fmt("%+.4f", F.col("slope"), 4), F.lit(" per day)")),
        F.concat(F.lit("AI posts: "), F.coalesce(F.col("total_ai_posts").cast("string"), F.lit("0"))),
        F.concat(F.lit("Posts per day: "), _fmt("%.1f", F.col("posts_per_day"), 1)),
        F.concat(F.lit("Insights: "), F.array_join("insights", ", ")),
    )
    report = F.when(F.col("status") == "OK", report).otherwise(
        F.format_string("Sentiment impact analysis\nInsufficient data: %d days", F.col("days")))
    return out.withColumn("report", report).select(
        F.col("days").cast("int").alias("days"), "status", "mean_sentiment", "slope", "trend", "total_ai_posts",
        "posts_per_day", "insights", "report")


def daily_report(summary: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Today's summary row (newest analysis_timestamp) as rounded fields and text;
    no row when there is no summary for today."""
    today = summary.where(F.col("analysis_date") == day(as_of))
    newest = today.orderBy(F.col("analysis_timestamp").desc()).limit(1)
    out = newest.select(
        "analysis_date", *COUNT_COLS,
        *[F.round(F.col(c).cast("double"), 2).alias(c) for c in CORR_COLS],
    )
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("Daily AI activity report for "), F.col("analysis_date").cast("string")),
        F.format_string("Community AI posts: %d", F.col(COUNT_COLS[0])),
        F.format_string("AI repositories: %d", F.col(COUNT_COLS[1])),
        F.format_string("AI coins: %d", F.col(COUNT_COLS[2])),
        F.concat(F.lit("Posts vs repositories correlation: "), _fmt("%.2f", F.col(CORR_COLS[0]), 2)),
        F.concat(F.lit("Posts vs coins correlation: "), _fmt("%.2f", F.col(CORR_COLS[1]), 2)),
        F.concat(F.lit("Repositories vs coins correlation: "), _fmt("%.2f", F.col(CORR_COLS[2]), 2)),
    )
    return out.withColumn("report", report)


def series_trend(df: DataFrame, by: Sequence[str], order_col: str, y: Column, digits: int = 6,
                 min_points: int = 2) -> DataFrame:
    """Per group: number of points and least-squares slope of ``y`` against the
    zero-based position in ``order_col`` order (date gaps ignored), with an
    Increasing/Decreasing label; NULL slope below ``min_points``."""
    indexed = with_series_index(df.withColumn("_y", y.cast("double")), order_col, by)
    agg = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.regr_slope(F.col("_y"), F.col("idx").cast("double")).alias("slope"),
    )
    agg = agg.withColumn("slope", F.when(F.col("days") >= min_points, F.col("slope")))
    return agg.withColumn("trend", trend_label(F.col("slope"), digits, "Increasing", "Decreasing"))


# -- which source leads -------------------------------------------------------

LEAD_PAIRS = (
    ("posts_repos", COUNT_COLS[0], COUNT_COLS[1]),
    ("posts_coins", COUNT_COLS[0], COUNT_COLS[2]),
    ("repos_coins", COUNT_COLS[1], COUNT_COLS[2]),
)


def lead_lag(daily: DataFrame, most: int = 14, min_points: int = 3) -> DataFrame:
    """Pearson's r of each pair of daily counts, the second taken ``lag`` calendar
    days after the first, for every lag from ``-most`` to ``most``.

    Each date hands its first count to its own day and its second to the day
    ``lag`` earlier, so that one grouping brings the two together and ``daily`` is
    computed once. ``best`` marks a pair's greatest r; the smallest shift wins a
    tie, then the one in which the first source leads.
    """
    lags = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag")
    pairs = F.explode(F.array(*(
        F.struct(F.lit(name).alias("pair"), F.col(x).alias("first"), F.col(y).alias("second")) for name, x, y in LEAD_PAIRS)))
    counts = daily.select("analysis_date", pairs.alias("p")).select("analysis_date", "p.*").select("*", lags)
    none = F.lit(None).cast("int")
    ends = F.explode(F.array(
        F.struct(F.col("analysis_date").alias("day"), F.col("first").alias("x"), none.alias("y")),
        F.struct(F.date_sub("analysis_date", F.col("lag")).alias("day"), none.alias("x"), F.col("second").alias("y"))))
    met = counts.select("pair", "lag", ends.alias("e")).groupBy("pair", "lag", "e.day").agg(
        F.max("e.x").alias("x"), F.max("e.y").alias("y")).where("x is not null and y is not null")
    found = met.groupBy("pair", "lag").agg(F.count(F.lit(1)).alias("days"), pearson("x", "y", min_points).alias("r"))

    names = F.explode(F.array(*(F.lit(name) for name, *_ in LEAD_PAIRS))).alias("pair")
    every = daily.sparkSession.range(1).select(names).select("pair", lags)
    order = Window.partitionBy("pair").orderBy(F.round("r", 6).desc_nulls_last(), F.abs("lag"), F.col("lag").desc())
    best = F.col("r").isNotNull() & (F.row_number().over(order) == 1)
    return every.join(found, ["pair", "lag"], "left").select(
        "pair", "lag", F.coalesce("days", F.lit(0).cast("long")).alias("days"), "r", best.alias("best"))
