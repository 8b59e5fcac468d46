"""Ready-made jobs over daily series: the summary table, its history, trends,
correlation and sentiment analyses, and the reports built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import mean_score, with_sentiment
from tidewatch.operators import series as S
from tidewatch.operators.enrich import day
from tidewatch.operators.forecast import forecast_counts
from tidewatch.operators.terms import rising_terms
from tidewatch.plans import common as C
from tidewatch.plans.common import FLAGGED_COINS_CTE, FLAGGED_REPOS_CTE, SCORED_POSTS_CTE
from tidewatch.session import work_dir
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

TODAY = C.RUN_AS_OF.date().isoformat()
AS_OF_TS = C.RUN_AS_OF.isoformat(sep=" ")


def summary_inputs(spark: SparkSession, folder: str):
    """Flagged posts (scored only where flagged), repositories and coins."""
    posts = C.posts(spark, folder, sentiment=False)
    posts = with_sentiment(posts, C.lexicon(spark, folder), only_where=F.col("ai_related"))
    return posts, C.repos(spark, folder), C.coins(spark, folder)


def build_summary(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                  since: dt.date | None = None) -> DataFrame:
    """The daily summary, of all run dates or of those from ``since`` on."""
    inputs = summary_inputs(spark, folder)
    if since is not None:
        inputs = [df.where(F.col("run_date") >= F.lit(since)) for df in inputs]
    return S.daily_summary(*inputs, as_of)


def daily_summary_build(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                        table: str | None = None) -> DataFrame:
    """Build the cross-source daily summary and upsert it into the summary table
    (an existing date keeps its first analysis_timestamp)."""
    table = table or f"{work_dir(spark, 'summary')}/correlation_analysis"
    summary = build_summary(spark, folder, as_of)
    W.upsert_by_key(spark, table, summary, "analysis_date", keep_first=("analysis_timestamp",))
    return W.read_table(spark, table).select(*S.SUMMARY_COLS)


_DAILY_COUNTS_SQL = f"""{SCORED_POSTS_CTE}, {FLAGGED_REPOS_CTE}, {FLAGGED_COINS_CTE},
per_source AS (
  SELECT run_date AS d, count(*) FILTER (WHERE ai_related) AS p, NULL::BIGINT AS g, NULL::BIGINT AS c,
         avg(sentiment_score::DECIMAL(20,12)) FILTER (WHERE ai_related)::DOUBLE AS s, NULL::DOUBLE AS st, NULL::DOUBLE AS pc
  FROM scored_posts GROUP BY run_date
  UNION ALL
  SELECT run_date, NULL, count(*) FILTER (WHERE ai_related), NULL, NULL, avg(stars) FILTER (WHERE ai_related), NULL
  FROM flagged_repos GROUP BY run_date
  UNION ALL
  SELECT run_date, NULL, NULL, count(*) FILTER (WHERE ai_related), NULL, NULL,
         avg(price_change_24h) FILTER (WHERE ai_related)
  FROM flagged_coins GROUP BY run_date),
daily AS (
  SELECT d, coalesce(max(p), 0)::INT AS p, coalesce(max(g), 0)::INT AS g, coalesce(max(c), 0)::INT AS c,
         max(s) AS s, max(st) AS st, max(pc) AS pc
  FROM per_source GROUP BY d),
windowed AS (
  SELECT a.d, a.p, a.g, a.c, a.s, a.st, a.pc, count(*) AS n,
         sum(b.p::HUGEINT) AS sp, sum(b.g::HUGEINT) AS sg, sum(b.c::HUGEINT) AS sc,
         sum(b.p::HUGEINT * b.p) AS spp, sum(b.g::HUGEINT * b.g) AS sgg, sum(b.c::HUGEINT * b.c) AS scc,
         sum(b.p::HUGEINT * b.g) AS spg, sum(b.p::HUGEINT * b.c) AS spc, sum(b.g::HUGEINT * b.c) AS sgc
  FROM daily a JOIN daily b ON b.d BETWEEN a.d - 30 AND a.d
  GROUP BY ALL)"""


def _r(sxy: str, sx: str, sy: str, sxx: str, syy: str) -> str:
    return (f"CASE WHEN n >= 3 AND n * {sxx} - {sx} * {sx} > 0 AND n * {syy} - {sy} * {sy} > 0 THEN "
            f"round(greatest(-1.0, least(1.0, (n * {sxy} - {sx} * {sy})::DOUBLE / "
            f"sqrt((n * {sxx} - {sx} * {sx})::DOUBLE * (n * {syy} - {sy} * {sy})::DOUBLE))), 4)::DECIMAL(5,4) END")


DAILY_SUMMARY_BUILD_SQL = f"""WITH {_DAILY_COUNTS_SQL}
SELECT d AS analysis_date, p AS reddit_ai_posts_count, g AS github_ai_repos_count, c AS crypto_ai_projects_count,
       s AS avg_reddit_sentiment, st AS avg_github_stars, pc AS avg_crypto_price_change,
       {_r('spg', 'sp', 'sg', 'spp', 'sgg')} AS reddit_github_correlation,
       {_r('spc', 'sp', 'sc', 'spp', 'scc')} AS reddit_crypto_correlation,
       {_r('sgc', 'sg', 'sc', 'sgg', 'scc')} AS github_crypto_correlation,
       TIMESTAMP '{AS_OF_TS}' AS analysis_timestamp
FROM windowed"""


def weekly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means of the summary's daily counts and posts-repositories correlation."""
    return S.weekly_trends(build_summary(spark, folder)).select(
        "week", "avg_reddit_posts", "avg_github_repos", "avg_crypto_projects", "avg_reddit_github_corr", "position")


WEEKLY_TRENDS_SQL = f"""WITH {_DAILY_COUNTS_SQL},
summary AS (SELECT d, p, g, c, {_r('spg', 'sp', 'sg', 'spp', 'sgg')} AS rg FROM windowed)
SELECT date_trunc('week', d)::DATE AS week, avg(p) AS avg_reddit_posts, avg(g) AS avg_github_repos,
       avg(c) AS avg_crypto_projects, avg(rg::DOUBLE) AS avg_reddit_github_corr,
       row_number() OVER (ORDER BY date_trunc('week', d) DESC)::INT AS position
FROM summary GROUP BY date_trunc('week', d)"""


def summary_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each run date's summary as that day's run saw it (only rows extracted by its end)."""
    posts = C.posts(spark, folder, sentiment=False)
    return S.summary_history(posts, C.repos(spark, folder), C.coins(spark, folder))


def daily_insights_report(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                          report_dir: str | None = None) -> DataFrame:
    """Today's summary counts and correlations as text; saved as a report file."""
    summary = build_summary(spark, folder, as_of, since=as_of.date() - dt.timedelta(days=30))
    out = W.settled(S.daily_report(summary, as_of))
    W.write_report(out, report_dir or f"{work_dir(spark, 'reports')}/daily_insights")
    return out


def daily_ai_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date of any source, the AI-related records of each. Sentiment stays NULL."""
    posts = C.posts(spark, folder, sentiment=False).withColumn("sentiment_score", F.lit(None).cast("double"))
    return S.daily_counts(posts, C.repos(spark, folder), C.coins(spark, folder))


def correlation_analysis_report(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                                report_dir: str | None = None) -> DataFrame:
    """Thirty-day correlations, trends and insight labels of the daily counts; saved as text."""
    out = W.settled(S.correlation_analysis(daily_ai_counts(spark, folder), as_of))
    W.write_report(out, report_dir or f"{work_dir(spark, 'reports')}/correlation_analysis")
    return out


def _scored_posts(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                  days: int | None = None) -> DataFrame:
    posts = C.posts(spark, folder, sentiment=False)
    if as_of is not None:
        start = as_of.date() - dt.timedelta(days=days or 0)
        posts = posts.where((F.to_date("extracted_at") >= F.lit(start))
                            & (F.col("extracted_at") <= F.lit(as_of).cast("timestamp_ntz")))
    return with_sentiment(posts, C.lexicon(spark, folder))


def daily_sentiment(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF) -> DataFrame:
    """Daily mean post sentiment and counts over the last week of extraction dates."""
    return S.daily_sentiment(_scored_posts(spark, folder, as_of, 7), as_of, 7).select(
        "day", "avg_sentiment", "post_count", "ai_post_count")


DAILY_SENTIMENT_SQL = f"""WITH {SCORED_POSTS_CTE}
SELECT extracted_at::DATE AS day, avg(sentiment_score::DECIMAL(20,12))::DOUBLE AS avg_sentiment, count(*) AS post_count,
       count(*) FILTER (WHERE ai_related) AS ai_post_count
FROM scored_posts
WHERE extracted_at::DATE BETWEEN DATE '{TODAY}' - 7 AND DATE '{TODAY}'
  AND extracted_at <= TIMESTAMP '{AS_OF_TS}' AND sentiment_score IS NOT NULL
GROUP BY extracted_at::DATE"""


def sentiment_impact_report(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                            report_dir: str | None = None) -> DataFrame:
    """The week's sentiment mean, trend, AI post totals and insight labels; saved as text."""
    daily = S.daily_sentiment(_scored_posts(spark, folder, as_of, 7), as_of, 7)
    out = W.settled(S.sentiment_report(daily))
    W.write_report(out, report_dir or f"{work_dir(spark, 'reports')}/sentiment_impact")
    return out


def community_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: sentiment trend over its daily mean sentiment."""
    posts = _scored_posts(spark, folder).where(F.col("subreddit").isNotNull())
    daily = posts.groupBy("subreddit", F.to_date("extracted_at").alias("day")).agg(
        mean_score(F.col("sentiment_score")).alias("avg_sentiment"),
        F.count(F.lit(1)).alias("post_count"),
        F.count_if(F.col("ai_related")).alias("ai_post_count"),
    ).where(F.col("day").isNotNull())
    trend = S.sentiment_trend(daily, ["subreddit"]).where("_ok")
    return trend.select("subreddit", "days", "mean_sentiment", "slope", "trend", "total_ai_posts", "posts_per_day")


COMMUNITY_SENTIMENT_TREND_SQL = f"""WITH {SCORED_POSTS_CTE},
daily AS (SELECT subreddit, extracted_at::DATE AS day, avg(sentiment_score::DECIMAL(20,12))::DOUBLE AS m, count(*) AS n,
                 count(*) FILTER (WHERE ai_related) AS a
          FROM scored_posts WHERE subreddit IS NOT NULL AND extracted_at IS NOT NULL GROUP BY ALL),
indexed AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY day) - 1 AS idx FROM daily)
SELECT subreddit, count(*)::INT AS days, avg(m) AS mean_sentiment, regr_slope(m, idx) AS slope,
       CASE WHEN round(regr_slope(m, idx), 6) > 0 THEN 'Improving' ELSE 'Declining' END AS trend,
       sum(a)::BIGINT AS total_ai_posts, avg(n) AS posts_per_day
FROM indexed GROUP BY subreddit HAVING count(*) >= 2"""


def language_repo_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: least-squares trend of its daily count of flagged repositories."""
    repos = C.repos(spark, folder).where(F.col("ai_related") & F.col("language").isNotNull())
    daily = repos.groupBy("language", "run_date").agg(F.count(F.lit(1)).alias("n"))
    return S.series_trend(daily, ["language"], "run_date", F.col("n")).select("language", "days", "slope", "trend")


LANGUAGE_REPO_TREND_SQL = f"""WITH {FLAGGED_REPOS_CTE},
daily AS (SELECT language, run_date, count(*) AS n FROM flagged_repos
          WHERE ai_related AND language IS NOT NULL GROUP BY ALL),
indexed AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY run_date) - 1 AS idx FROM daily)
SELECT language, count(*)::INT AS days,
       CASE WHEN count(*) >= 2 THEN regr_slope(n, idx) END AS slope,
       CASE WHEN count(*) < 2 THEN NULL WHEN round(regr_slope(n, idx), 6) > 0 THEN 'Increasing'
            ELSE 'Decreasing' END AS trend
FROM indexed GROUP BY language"""


def ai_coin_price_trend(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF) -> DataFrame:
    """Per flagged coin over the last 30 days: price trend, range and days quoted."""
    coins = C.coins(spark, folder).where(
        (F.col("run_date") >= F.date_sub(day(as_of), 30)) & (F.col("run_date") <= day(as_of))
        & F.col("current_price").isNotNull() & F.col("ai_related"))
    trend = S.series_trend(coins, ["id"], "run_date", F.col("current_price"), digits=8).where(F.col("days") >= 2)
    ranges = coins.groupBy("id").agg(F.min("current_price").alias("min_price"),
                                     F.max("current_price").alias("max_price"))
    return trend.join(ranges, "id").select("id", "days", "slope", "trend", "min_price", "max_price")


AI_COIN_PRICE_TREND_SQL = f"""WITH {FLAGGED_COINS_CTE},
recent AS (SELECT * FROM flagged_coins WHERE ai_related AND current_price IS NOT NULL
           AND run_date BETWEEN DATE '{TODAY}' - 30 AND DATE '{TODAY}'),
indexed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date) - 1 AS idx FROM recent)
SELECT id, count(*)::INT AS days, regr_slope(current_price::DOUBLE, idx) AS slope,
       CASE WHEN round(regr_slope(current_price::DOUBLE, idx), 8) > 0 THEN 'Increasing' ELSE 'Decreasing' END
         AS trend,
       min(current_price) AS min_price, max(current_price) AS max_price
FROM indexed GROUP BY id HAVING count(*) >= 2"""


SUMMARY_HISTORY_REPLAY_SQL = f"""WITH {C.FLAGGED_POSTS_CTE}, {FLAGGED_REPOS_CTE}, {FLAGGED_COINS_CTE},
all_rows AS (
  SELECT 'p' AS s, run_date, extracted_at, ai_related FROM flagged_posts
  UNION ALL SELECT 'g', run_date, extracted_at, ai_related FROM flagged_repos
  UNION ALL SELECT 'c', run_date, extracted_at, ai_related FROM flagged_coins),
runs AS (SELECT DISTINCT run_date AS run FROM all_rows),
vis AS (
  SELECT r.run, a.run_date AS d,
         count(*) FILTER (WHERE a.ai_related AND s = 'p')::HUGEINT AS p,
         count(*) FILTER (WHERE a.ai_related AND s = 'g')::HUGEINT AS g,
         count(*) FILTER (WHERE a.ai_related AND s = 'c')::HUGEINT AS c
  FROM runs r JOIN all_rows a
    ON a.run_date BETWEEN r.run - 30 AND r.run AND a.extracted_at <= r.run + INTERVAL '23:59:59'
  GROUP BY ALL),
windowed AS (
  SELECT run, count(*) AS n, sum(p) AS sp, sum(g) AS sg, sum(c) AS sc, sum(p * p) AS spp, sum(g * g) AS sgg,
         sum(c * c) AS scc, sum(p * g) AS spg, sum(p * c) AS spc, sum(g * c) AS sgc
  FROM vis GROUP BY run)
SELECT runs.run AS analysis_date, coalesce(own.p, 0)::INT AS reddit_ai_posts_count,
       coalesce(own.g, 0)::INT AS github_ai_repos_count, coalesce(own.c, 0)::INT AS crypto_ai_projects_count,
       {_r('spg', 'sp', 'sg', 'spp', 'sgg')} AS reddit_github_correlation,
       {_r('spc', 'sp', 'sc', 'spp', 'scc')} AS reddit_crypto_correlation,
       {_r('sgc', 'sg', 'sc', 'sgg', 'scc')} AS github_crypto_correlation,
       runs.run + INTERVAL '23:59:59' AS analysis_timestamp
FROM runs LEFT JOIN vis own ON own.run = runs.run AND own.d = runs.run
LEFT JOIN windowed ON windowed.run = runs.run"""


def community_ai_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: least-squares trend of its daily share of AI-related posts
    (per run date, date gaps ignored), telling growing AI interest apart from
    growing traffic."""
    posts = C.posts(spark, folder, sentiment=False).where(F.col("subreddit").isNotNull())
    daily = posts.groupBy("subreddit", "run_date").agg(
        (F.count_if(F.col("ai_related")) / F.count(F.lit(1))).alias("share"))
    trend = S.series_trend(daily, ["subreddit"], "run_date", F.col("share"))
    means = daily.groupBy("subreddit").agg(F.avg("share").alias("mean_share"))
    return trend.join(means, "subreddit").select("subreddit", "days", "mean_share", "slope", "trend")


COMMUNITY_AI_SHARE_TREND_SQL = f"""WITH {C.FLAGGED_POSTS_CTE},
daily AS (SELECT subreddit, run_date, count(*) FILTER (WHERE ai_related) / count(*) AS share
          FROM flagged_posts WHERE subreddit IS NOT NULL GROUP BY ALL),
indexed AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY run_date) - 1 AS idx FROM daily)
SELECT subreddit, count(*)::INT AS days, avg(share) AS mean_share,
       CASE WHEN count(*) >= 2 THEN regr_slope(share, idx) END AS slope,
       CASE WHEN count(*) < 2 THEN NULL WHEN round(regr_slope(share, idx), 6) > 0 THEN 'Increasing'
            ELSE 'Decreasing' END AS trend
FROM indexed GROUP BY subreddit"""


# The figures that each analysis of a run reports.
ANALYSIS_MEASURES = {
    "correlation": ("data_points", "rg", "rc", "gc", "posts_slope", "repos_slope", "coins_slope"),
    "sentiment": ("days", "mean_sentiment", "slope", "total_ai_posts", "posts_per_day"),
}


def analysis_run(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                 report_dir: str | None = None) -> DataFrame:
    """The nightly analysis: thirty-day correlations and, independently, the week's
    sentiment. One row per analysis and measure, with the analysis' status and
    insights; both reports are saved. If one analysis fails, the other is still
    finished and saved before the error is raised."""
    reports = report_dir or work_dir(spark, "reports")
    jobs = {"correlation": correlation_analysis_report, "sentiment": sentiment_impact_report}
    done, failed = [], []
    for name, job in jobs.items():
        try:
            row = job(spark, folder, as_of, f"{reports}/{name}").first()
        except Exception as err:
            failed.append(err)
            continue
        done += [(name, m, None if row[m] is None else float(row[m]), row.status, row.insights) for m in ANALYSIS_MEASURES[name]]
    if failed:
        raise failed[0]
    return spark.createDataFrame(done, "analysis string, measure string, value double, status string, insights array<string>")


def hype_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether discussion runs ahead of development and the coin market: correlations
    of the daily AI counts at leads and lags of up to two weeks."""
    return S.lead_lag(daily_ai_counts(spark, folder))


HYPE_LEAD_LAG_SQL = f"""WITH {C.FLAGGED_POSTS_CTE}, {FLAGGED_REPOS_CTE}, {FLAGGED_COINS_CTE},
flags AS (
  SELECT run_date AS d, ai_related::INT AS p, 0 AS g, 0 AS c FROM flagged_posts
  UNION ALL SELECT run_date, 0, ai_related::INT, 0 FROM flagged_repos
  UNION ALL SELECT run_date, 0, 0, ai_related::INT FROM flagged_coins),
daily AS (SELECT d, sum(p) AS p, sum(g) AS g, sum(c) AS c FROM flags GROUP BY d),
pairs AS (
  SELECT 'posts_repos' AS pair, a.d AS x_day, b.d AS y_day, a.p AS x, b.g AS y FROM daily a, daily b
  UNION ALL SELECT 'posts_coins', a.d, b.d, a.p, b.c FROM daily a, daily b
  UNION ALL SELECT 'repos_coins', a.d, b.d, a.g, b.c FROM daily a, daily b),
grid AS (SELECT pair, lag::INT AS lag FROM (VALUES ('posts_repos'), ('posts_coins'), ('repos_coins')) v(pair), range(-14, 15) r(lag)),
found AS (
  SELECT grid.pair, grid.lag, count(x) AS days,
         CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
  FROM grid LEFT JOIN pairs ON pairs.pair = grid.pair AND y_day - x_day = grid.lag
  GROUP BY ALL)
SELECT pair, lag, days, r,
       r IS NOT NULL AND row_number() OVER (PARTITION BY pair ORDER BY round(r, 6) DESC NULLS LAST, abs(lag), lag DESC) = 1 AS best
FROM found"""


def rising_terms_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """What AI posts newly talk about: per week, the twenty title terms whose share
    of posts grew most over the week before."""
    return rising_terms(C.posts(spark, folder, sentiment=False)).select(
        "week", "position", "term", "posts", "share", "previous_share", "growth")


RISING_TERMS_WEEKLY_SQL = f"""WITH {C.FLAGGED_POSTS_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date, title NULLS FIRST, ai_related) AS n
  FROM flagged_posts WHERE run_date IS NOT NULL),
counted AS (SELECT row_number() OVER () AS post, date_trunc('week', run_date)::DATE AS week, title FROM numbered WHERE n = 1 AND ai_related),
totals AS (SELECT week, count(*) AS total FROM counted GROUP BY week),
words AS (SELECT DISTINCT post, week, unnest(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{Nd}}'']+')) AS term FROM counted),
terms AS (SELECT week, term, count(*) AS posts FROM words WHERE length(term) >= 3 GROUP BY week, term),
shares AS (
  SELECT t.week, t.term, t.posts, t.posts / w.total AS share, coalesce(p.posts, 0) / b.total AS previous_share
  FROM terms t JOIN totals w ON w.week = t.week JOIN totals b ON b.week = t.week - 7
  LEFT JOIN terms p ON p.week = t.week - 7 AND p.term = t.term)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY round(share - previous_share, 9) DESC, term))::INT AS position,
       term, posts, share, previous_share, share - previous_share AS growth
FROM shares WHERE share > previous_share
QUALIFY position <= 20"""


def ai_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's daily number of AI-related records in the coming week, with the
    error that the chosen method had on the last two weeks."""
    names = dict(zip(("posts", "repos", "coins"), S.COUNT_COLS))
    by_source = F.explode(F.array(*(F.struct(F.lit(source).alias("source"), F.col(c).alias("n")) for source, c in names.items())))
    counts = daily_ai_counts(spark, folder).select(F.col("analysis_date").alias("day"), by_source.alias("s"))
    return forecast_counts(counts.select("s.source", "day", "s.n"))
