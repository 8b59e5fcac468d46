"""Which projects do the posts talk about?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.keywords import WORD_CHAR
from tidewatch.operators.keyword_index import distinct_texts, keyword_hits
from tidewatch.sources import tables as T


def project_names(repos: DataFrame, coins: DataFrame) -> DataFrame:
    """Rows (source, name, projects): lower-cased names of repositories, names and
    symbols of coins, and how many projects carry each."""
    named = repos.select(F.lit("repos").alias("source"), "name", F.col("id").cast("string").alias("id"))
    for column in ("name", "symbol"):
        named = named.unionByName(coins.select(F.lit("coins").alias("source"), F.col(column).alias("name"), "id"))
    named = named.withColumn("name", F.lower("name")).where(F.col("name").rlike(f"[{WORD_CHAR}]"))
    return named.groupBy("source", "name").agg(F.count_distinct("id").alias("projects"))


def project_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and communities that mention each repository's or coin's name as a
    whole word, and the first day on which one did."""
    names = project_names(T.read_table(spark, folder, T.REPOS), T.read_table(spark, folder, T.COINS))
    posts, texts = distinct_texts(T.read_table(spark, folder, T.POSTS), ["title", "selftext"])
    seen = posts.groupBy("text_id", "id", "subreddit").agg(F.min("run_date").alias("run_date"))
    hits = keyword_hits(texts, names.select(F.col("name").alias("keyword")), whole_word=True)
    mentions = hits.join(seen, "text_id").groupBy(F.col("keyword").alias("name")).agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("subreddit").alias("communities"), F.min("run_date").alias("first_mention"))
    return names.join(mentions, "name").select("source", "name", "projects", "posts", "communities", "first_mention")


# Runs of letters and digits are put between marks, so that plain search finds
# whole words; names that begin or end with another character take a pattern.
PROJECT_MENTIONS_SQL = r"""WITH names AS (
  SELECT source, lower(name) AS name, count(DISTINCT id) AS projects
  FROM (SELECT 'repos' AS source, name, id::VARCHAR AS id FROM repo_snapshots
        UNION ALL SELECT 'coins', name, id FROM coin_snapshots
        UNION ALL SELECT 'coins', symbol, id FROM coin_snapshots)
  WHERE regexp_matches(name, '[\p{L}\p{Nd}]') GROUP BY ALL),
marked_names AS (
  SELECT DISTINCT name, regexp_replace(name, '([\p{L}\p{Nd}]+)', '~\1~', 'g') AS marked,
         regexp_matches(name, '^[\p{L}\p{Nd}](.*[\p{L}\p{Nd}])?$', 's') AS plain FROM names),
texts AS (SELECT text, regexp_replace(text, '([\p{L}\p{Nd}]+)', '~\1~', 'g') AS marked FROM (
  SELECT DISTINCT lower(coalesce(title, '') || ' ' || coalesce(selftext, '')) AS text FROM post_snapshots)),
hits AS (
  SELECT name, text FROM marked_names n JOIN texts t ON contains(t.marked, n.marked)
  WHERE CASE WHEN plain THEN true ELSE regexp_matches(text, '(^|[^\p{L}\p{Nd}])' || regexp_escape(name) || '($|[^\p{L}\p{Nd}])') END)
SELECT source, name, any_value(projects) AS projects, count(DISTINCT id) AS posts, count(DISTINCT subreddit) AS communities,
       min(run_date) AS first_mention
FROM names JOIN hits USING (name)
JOIN post_snapshots ON lower(coalesce(title, '') || ' ' || coalesce(selftext, '')) = text
GROUP BY source, name"""
