"""Reading the warehouse and landing tables.

A warehouse folder holds one Parquet dataset per table, named after the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "post_snapshots"
REPOS = "repo_snapshots"
COINS = "coin_snapshots"
POST_PAGES = "post_pages"
REPO_PAGES = "repo_pages"
COIN_PAGES = "coin_pages"
CHECKS = "check_history"
LEXICON = "lexicon"

SNAPSHOT_TABLES = (POSTS, REPOS, COINS)
ALL_TABLES = (POSTS, REPOS, COINS, POST_PAGES, REPO_PAGES, COIN_PAGES, CHECKS, LEXICON)

# Names the quality log and the monitors use for the three entity tables.
LOG_NAMES = {POSTS: "reddit_posts", REPOS: "github_repos", COINS: "crypto_data"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=ALL_TABLES) -> None:
    """Expose the folder's tables as temporary views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def scan(spark: SparkSession, folder: str, table_or_sql: str) -> DataFrame:
    """A warehouse table by name, or the result of a user's SQL over all tables."""
    text = table_or_sql.strip()
    if text in ALL_TABLES:
        return read_table(spark, folder, text)
    register_views(spark, folder)
    return spark.sql(text)
