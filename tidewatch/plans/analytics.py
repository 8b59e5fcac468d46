"""Ready-made analytics jobs over a warehouse folder.

Each job takes ``(spark, folder)`` and returns a DataFrame. Where the result can
be stated in plain SQL, a DuckDB statement of it sits next to the job (``*_SQL``)
and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import keywords
from tidewatch.functions.sentiment import with_sentiment
from tidewatch.operators import analytics as A
from tidewatch.operators import enrich
from tidewatch.plans import common as C
from tidewatch.plans.common import FLAGGED_COINS_CTE, FLAGGED_POSTS_CTE, FLAGGED_REPOS_CTE, SCORED_POSTS_CTE
from tidewatch.sources import tables as T

TODAY = C.RUN_AS_OF.date().isoformat()


# -- flags and sentiment ----------------------------------------------------

def flag_posts(spark: SparkSession, folder: str) -> DataFrame:
    """AI flag of every post snapshot (substring keywords in title and body)."""
    return C.posts(spark, folder, sentiment=False).select("id", "run_date", "ai_related")


FLAG_POSTS_SQL = f"WITH {FLAGGED_POSTS_CTE} SELECT id, run_date, ai_related FROM flagged_posts"


def flag_posts_whole_word(spark: SparkSession, folder: str) -> DataFrame:
    """AI flag of every post snapshot where keywords must stand as whole words."""
    df = enrich.flag_posts(T.read_table(spark, folder, T.POSTS), whole_word=True)
    return df.select("id", "run_date", "ai_related")


FLAG_POSTS_WHOLE_WORD_SQL = f"""WITH {FLAGGED_POSTS_CTE}
SELECT id, run_date, regexp_matches(_t, '(^|[^\\p{{L}}\\p{{Nd}}])(?:{'|'.join(keywords.POST_KEYWORDS)})([^\\p{{L}}\\p{{Nd}}]|$)')
  AS ai_related
FROM flagged_posts"""


def flag_repos(spark: SparkSession, folder: str) -> DataFrame:
    """AI flag of every repository snapshot (keywords in name and description)."""
    return C.repos(spark, folder).select("id", "run_date", "ai_related")


FLAG_REPOS_SQL = f"WITH {FLAGGED_REPOS_CTE} SELECT id, run_date, ai_related FROM flagged_repos"


def flag_coins(spark: SparkSession, folder: str) -> DataFrame:
    """AI flag of every coin snapshot (keywords in name and id)."""
    return C.coins(spark, folder).select("id", "run_date", "ai_related")


FLAG_COINS_SQL = f"WITH {FLAGGED_COINS_CTE} SELECT id, run_date, ai_related FROM flagged_coins"


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment polarity of every post snapshot."""
    df = enrich.score_posts(T.read_table(spark, folder, T.POSTS), C.lexicon(spark, folder))
    return df.select("id", "run_date", "sentiment_score")


POST_SENTIMENT_SQL = f"WITH {SCORED_POSTS_CTE} SELECT id, run_date, sentiment_score FROM scored_posts"


# -- rankings ---------------------------------------------------------------

def top_engagement_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 flagged post snapshots with the highest score plus comments."""
    return A.top_engagement(C.posts(spark, folder, sentiment=False), lexicon=C.lexicon(spark, folder))


TOP_ENGAGEMENT_POSTS_SQL = f"""WITH {SCORED_POSTS_CTE}
SELECT row_number() OVER (ORDER BY score + num_comments DESC NULLS FIRST, id, run_date)::INT AS position,
       id, run_date, title, score, num_comments, sentiment_score, subreddit, created_utc
FROM scored_posts WHERE ai_related
ORDER BY position LIMIT 20"""


def trending_posts_today(spark: SparkSession, folder: str) -> DataFrame:
    """Today's ten highest-scoring flagged posts with rounded sentiment."""
    return A.trending_posts(C.posts(spark, folder, sentiment=False), C.RUN_AS_OF, lexicon=C.lexicon(spark, folder))


TRENDING_POSTS_TODAY_SQL = f"""WITH {SCORED_POSTS_CTE}
SELECT row_number() OVER (ORDER BY score DESC NULLS FIRST, id)::INT AS position,
       id, title, score, round(sentiment_score, 3) AS sentiment, subreddit
FROM scored_posts WHERE ai_related AND run_date = DATE '{TODAY}'
ORDER BY position LIMIT 10"""


def hottest_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The five flagged repository snapshots with the most stars."""
    return A.hottest_repos(C.repos(spark, folder))


HOTTEST_REPOS_SQL = f"""WITH {FLAGGED_REPOS_CTE}
SELECT row_number() OVER (ORDER BY stars DESC NULLS FIRST, id, run_date)::INT AS position,
       id, run_date, name, stars, language, left(description, 60) AS description_preview
FROM flagged_repos WHERE ai_related ORDER BY position LIMIT 5"""


def coin_performance(spark: SparkSession, folder: str) -> DataFrame:
    """All flagged coin snapshots by market-cap rank."""
    return A.coin_performance(C.coins(spark, folder))


COIN_PERFORMANCE_SQL = f"""WITH {FLAGGED_COINS_CTE}
SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, id, run_date)::INT AS position,
       id, run_date, name, symbol, current_price, price_change_24h, market_cap_rank
FROM flagged_coins WHERE ai_related"""


def community_top_posts_page(spark: SparkSession, folder: str) -> DataFrame:
    """First page of 50 posts per community and run date, by score."""
    return A.community_top_posts_page(T.read_table(spark, folder, T.POSTS))


COMMUNITY_TOP_POSTS_PAGE_SQL = """SELECT * FROM (
  SELECT run_date, subreddit,
         row_number() OVER (PARTITION BY run_date, subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank,
         id, score, num_comments
  FROM post_snapshots) WHERE rank <= 50"""


def repo_stars_page_two(spark: SparkSession, folder: str) -> DataFrame:
    """Second page of 30 repositories per run date, by stars."""
    return A.repo_stars_page(T.read_table(spark, folder, T.REPOS), per_page=30, page=2)


REPO_STARS_PAGE_TWO_SQL = """SELECT * FROM (
  SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY stars DESC NULLS LAST, id)::INT AS rank,
         id, full_name, stars
  FROM repo_snapshots) WHERE rank BETWEEN 31 AND 60"""


def top_coins_by_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Top 200 coins by market capitalisation per run date."""
    return A.top_coins_by_market_cap(T.read_table(spark, folder, T.COINS))


TOP_COINS_BY_MARKET_CAP_SQL = """SELECT * FROM (
  SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY market_cap DESC NULLS LAST, id)::INT AS cap_rank,
         id, market_cap, market_cap_rank, current_price
  FROM coin_snapshots) WHERE cap_rank <= 200"""


def recent_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest quality check results."""
    return A.recent_checks(T.read_table(spark, folder, T.CHECKS))


RECENT_QUALITY_METRICS_SQL = """SELECT row_number() OVER (ORDER BY check_timestamp DESC, table_name, metric_name,
         status, metric_value DESC NULLS LAST)::INT AS position,
       table_name, metric_name, metric_value, threshold_value, status, check_timestamp
FROM check_history ORDER BY position LIMIT 10"""


# -- popularity -------------------------------------------------------------

def language_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged repository snapshots per language: count and stars."""
    return A.language_popularity(C.repos(spark, folder))


LANGUAGE_POPULARITY_SQL = f"""WITH {FLAGGED_REPOS_CTE}
SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars, sum(stars)::BIGINT AS total_stars,
       row_number() OVER (ORDER BY count(*) DESC, language)::INT AS position
FROM flagged_repos WHERE ai_related AND language IS NOT NULL GROUP BY language"""


def language_popularity_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Language popularity counting each flagged repository once, at its latest snapshot."""
    return A.language_popularity(C.repos(spark, folder), latest_only=True)


LANGUAGE_POPULARITY_LATEST_SQL = f"""WITH {FLAGGED_REPOS_CTE},
latest AS (SELECT * FROM flagged_repos QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1)
SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars, sum(stars)::BIGINT AS total_stars,
       row_number() OVER (ORDER BY count(*) DESC, language)::INT AS position
FROM latest WHERE ai_related AND language IS NOT NULL GROUP BY language"""


def topic_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Topics of flagged repositories at their latest snapshot."""
    return A.topic_popularity(C.repos(spark, folder))


TOPIC_POPULARITY_SQL = f"""WITH {FLAGGED_REPOS_CTE},
latest AS (SELECT * FROM flagged_repos QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1),
carried AS (SELECT DISTINCT id, stars, unnest(topics) AS topic FROM latest WHERE ai_related)
SELECT topic, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars,
       row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS position
FROM carried WHERE topic IS NOT NULL GROUP BY topic"""


# -- per community / per day ------------------------------------------------

def community_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per community and run date: posts, flagged posts and their mean sentiment."""
    df = C.posts(spark, folder, sentiment=False)
    # Sentiment is scored only where it is averaged: on flagged rows.
    df = with_sentiment(df, C.lexicon(spark, folder), only_where=F.col("ai_related"))
    return A.community_daily_metrics(df)


COMMUNITY_DAILY_METRICS_SQL = f"""WITH {SCORED_POSTS_CTE}
SELECT run_date, subreddit, count(*) AS posts, count(*) FILTER (WHERE ai_related) AS ai_posts,
       avg(sentiment_score::DECIMAL(20,12)) FILTER (WHERE ai_related)::DOUBLE AS avg_ai_sentiment
FROM scored_posts GROUP BY run_date, subreddit"""


def comment_ratio_by_community(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: mean comments-per-score ratio and whether it reaches the limit of 5."""
    return A.comment_ratio_by_community(T.read_table(spark, folder, T.POSTS))


COMMENT_RATIO_BY_COMMUNITY_SQL = """SELECT subreddit, count(*) AS posts, count(*) FILTER (WHERE score > 0) AS scored,
       avg(num_comments::DOUBLE / score) FILTER (WHERE score > 0 AND num_comments IS NOT NULL) AS mean_ratio,
       avg(num_comments::DOUBLE / score) FILTER (WHERE score > 0 AND num_comments IS NOT NULL) >= 5 AS above_limit
FROM post_snapshots WHERE subreddit IS NOT NULL GROUP BY subreddit"""


def coin_ai_vs_market_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: mean 24-hour change of AI coins against all other coins."""
    return A.coin_ai_vs_market_daily(C.coins(spark, folder))


COIN_AI_VS_MARKET_DAILY_SQL = f"""WITH {FLAGGED_COINS_CTE}
SELECT run_date, count(*) FILTER (WHERE ai_related) AS ai_coins, count(*) FILTER (WHERE NOT ai_related) AS other_coins,
       avg(price_change_24h) FILTER (WHERE ai_related) AS ai_avg_change,
       avg(price_change_24h) FILTER (WHERE NOT ai_related) AS other_avg_change,
       ai_avg_change - other_avg_change AS spread
FROM flagged_coins GROUP BY run_date"""


def _flagged_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "posts": C.posts(spark, folder, sentiment=False).select("id", "run_date", "ai_related"),
        "repos": C.repos(spark, folder).select(F.col("id").cast("string").alias("id"), "run_date", "ai_related"),
        "coins": C.coins(spark, folder).select("id", "run_date", "ai_related"),
    }


def daily_new_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and run date: ids seen, first seen, and flagged newcomers."""
    return A.daily_new_entities(_flagged_tables(spark, folder))


DAILY_NEW_ENTITIES_SQL = f"""WITH {FLAGGED_POSTS_CTE}, {FLAGGED_REPOS_CTE}, {FLAGGED_COINS_CTE},
keyed AS (
  SELECT 'posts' AS source, id, run_date, ai_related FROM flagged_posts
  UNION ALL SELECT 'repos', id::VARCHAR, run_date, ai_related FROM flagged_repos
  UNION ALL SELECT 'coins', id, run_date, ai_related FROM flagged_coins),
per_key AS (SELECT source, id, run_date, bool_or(ai_related) AS ai FROM keyed GROUP BY ALL),
firsts AS (SELECT *, min(run_date) OVER (PARTITION BY source, id) AS first FROM per_key)
SELECT source, run_date, count(*) AS seen, count(*) FILTER (WHERE run_date = first) AS new,
       count(*) FILTER (WHERE run_date = first AND ai) AS new_ai
FROM firsts GROUP BY source, run_date"""


def late_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot table and run date: rows, late rows and the largest delay."""
    return A.late_rows_by_day({name: T.read_table(spark, folder, name) for name in T.SNAPSHOT_TABLES})


LATE_ROWS_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, run_date, count(*) AS rows,
       count(*) FILTER (WHERE extracted_at::DATE > run_date) AS late_rows,
       coalesce(max(extracted_at::DATE - run_date) FILTER (WHERE extracted_at::DATE > run_date), 0)::INT
         AS max_delay_days
FROM {name} GROUP BY run_date"""
    for name in T.SNAPSHOT_TABLES)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null share of every stored column of the three snapshot tables."""
    return A.null_profile({name: T.read_table(spark, folder, name) for name in T.SNAPSHOT_TABLES})


def _null_profile_sql(name: str) -> str:
    # Values are turned into text with NULL as a marker, so the unpivot keeps them.
    return f"""SELECT '{name}' AS table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v = chr(0)) AS nulls,
       100.0 * count(*) FILTER (WHERE v = chr(0)) / count(*) AS null_percentage
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM {name})
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name"""


NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_sql(name) for name in T.SNAPSHOT_TABLES)


def latest_post_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest state of each post with first-seen date, snapshot count and score gain."""
    return A.latest_post_state(T.read_table(spark, folder, T.POSTS))


LATEST_POST_STATE_SQL = """SELECT id, max(run_date) AS run_date, min(run_date) AS first_seen, count(*) AS snapshots,
       arg_max_null(title, run_date) AS title, arg_max_null(score, run_date) AS score,
       arg_max_null(num_comments, run_date) AS num_comments, arg_max_null(subreddit, run_date) AS subreddit,
       (arg_max_null(score, run_date)::BIGINT - arg_min_null(score, run_date)::BIGINT) AS score_gain
FROM post_snapshots GROUP BY id"""


def repo_star_gain_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 flagged repositories with the largest star gain over their snapshots."""
    return A.repo_star_gain_top(C.repos(spark, folder))


REPO_STAR_GAIN_TOP_SQL = f"""WITH {FLAGGED_REPOS_CTE},
ends AS (
  SELECT id, arg_max_null(full_name, run_date) AS full_name, arg_min_null(stars, run_date) AS first_stars,
         arg_max_null(stars, run_date) AS last_stars, arg_max_null(ai_related, run_date) AS ai, count(*) AS n
  FROM flagged_repos GROUP BY id)
SELECT row_number() OVER (ORDER BY last_stars::BIGINT - first_stars DESC, id)::INT AS position,
       id, full_name, first_stars, last_stars, (last_stars::BIGINT - first_stars) AS gain
FROM ends WHERE ai AND n >= 2 AND first_stars IS NOT NULL AND last_stars IS NOT NULL
ORDER BY position LIMIT 20"""


def author_ai_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 authors with the most distinct flagged posts."""
    return A.author_ai_activity(C.posts(spark, folder, sentiment=False))


AUTHOR_AI_ACTIVITY_SQL = f"""WITH {FLAGGED_POSTS_CTE},
newest AS (SELECT id, arg_max_null(score, run_date) AS newest_score FROM post_snapshots GROUP BY id),
authored AS (SELECT DISTINCT author, id FROM flagged_posts
             WHERE ai_related AND author IS NOT NULL AND author <> '[deleted]'),
per_author AS (SELECT author, count(*) AS ai_posts, sum(newest_score)::BIGINT AS total_score
               FROM authored JOIN newest USING (id) GROUP BY author)
SELECT row_number() OVER (ORDER BY ai_posts DESC, total_score DESC NULLS LAST, author)::INT AS position,
       author, ai_posts, total_score
FROM per_author ORDER BY position LIMIT 20"""


# -- today's activity -------------------------------------------------------

def ecosystem_health(spark: SparkSession, folder: str) -> DataFrame:
    """Today's flagged count and mean measure for each of the three sources."""
    today = enrich.day(C.RUN_AS_OF)
    posts = C.posts(spark, folder, sentiment=False).where((F.col("run_date") == today) & F.col("ai_related"))
    posts = enrich.score_posts(posts, C.lexicon(spark, folder))
    return A.ecosystem_health(posts, C.repos(spark, folder), C.coins(spark, folder), C.RUN_AS_OF)


ECOSYSTEM_HEALTH_SQL = f"""WITH {SCORED_POSTS_CTE}, {FLAGGED_REPOS_CTE}, {FLAGGED_COINS_CTE}
SELECT 'Reddit AI Activity' AS metric, count(*) AS count, round(avg(sentiment_score::DECIMAL(20,12)), 3)::DOUBLE AS avg_value
FROM scored_posts WHERE ai_related AND run_date = DATE '{TODAY}'
UNION ALL
SELECT 'GitHub AI Repos', count(*), round(avg(stars), 0) FROM flagged_repos
WHERE ai_related AND run_date = DATE '{TODAY}'
UNION ALL
SELECT 'Crypto AI Projects', count(*), round(avg(current_price), 2)::DOUBLE FROM flagged_coins
WHERE ai_related AND run_date = DATE '{TODAY}'"""


def source_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Today's row count per source table."""
    tables = {"Reddit": T.POSTS, "GitHub": T.REPOS, "Crypto": T.COINS}
    return A.source_record_counts({k: T.read_table(spark, folder, v) for k, v in tables.items()}, C.RUN_AS_OF)


SOURCE_RECORD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS source, count(*) AS records FROM {name} WHERE run_date = DATE '{TODAY}'"
    for label, name in (("Reddit", T.POSTS), ("GitHub", T.REPOS), ("Crypto", T.COINS)))


def adhoc_sql_scan(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """A user's own SQL over the warehouse tables (by default: rows and flagged
    share per source and run date, a typical dashboard tile)."""
    statement = sql or ADHOC_DEFAULT_SQL
    return T.scan(spark, folder, statement)


# A dashboard tile an analyst would write against the warehouse.
ADHOC_DEFAULT_SQL = """
SELECT 'posts' AS source, run_date, count(*) AS rows, count(DISTINCT subreddit) AS groups
FROM post_snapshots GROUP BY run_date
UNION ALL
SELECT 'repos', run_date, count(*), count(DISTINCT language) FROM repo_snapshots GROUP BY run_date
UNION ALL
SELECT 'coins', run_date, count(*), count(DISTINCT symbol) FROM coin_snapshots GROUP BY run_date
UNION ALL
SELECT 'checks', to_date(check_timestamp), count(*), count(DISTINCT table_name) FROM check_history
GROUP BY to_date(check_timestamp)
"""


def repo_owner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: flagged repositories, their distinct owners (the part of
    full_name before '/'), the owner with the most of them (ties: the first
    name) and that owner's share. Counting per (date, owner) first keeps a
    dominant owner to one partial row per task."""
    repos = C.repos(spark, folder).where("ai_related").withColumn(
        "owner", F.substring_index(F.col("full_name"), "/", 1))
    per_owner = repos.groupBy("run_date", "owner").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.when(F.col("owner").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("owner")))
    per_day = per_owner.groupBy("run_date").agg(
        F.sum("n").alias("flagged_repos"),
        F.count("owner").alias("owners"),
        F.min_by(F.struct("owner", "n"), rank_key).alias("_top"),
    )
    return per_day.select(
        "run_date", "flagged_repos", "owners", F.col("_top.owner").alias("top_owner"),
        (F.col("_top.n") / F.col("flagged_repos")).alias("top_owner_share"))


REPO_OWNER_CONCENTRATION_SQL = f"""WITH {FLAGGED_REPOS_CTE},
per_owner AS (SELECT run_date, split_part(full_name, '/', 1) AS owner, count(*) AS n
              FROM flagged_repos WHERE ai_related GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY owner IS NULL, n DESC, owner) AS r
           FROM per_owner)
SELECT run_date, sum(n) AS flagged_repos, count(owner) AS owners,
       max(CASE WHEN r = 1 AND owner IS NOT NULL THEN owner END) AS top_owner,
       max(CASE WHEN r = 1 AND owner IS NOT NULL THEN n END) / sum(n) AS top_owner_share
FROM ranked GROUP BY run_date"""
