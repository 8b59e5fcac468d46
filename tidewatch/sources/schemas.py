"""The warehouse tables: their columns, types, keys and defaults.

``conform_table`` casts a DataFrame to a table's schema, fills the defaults
(``run_date`` = the run's date, ``ai_related`` = false, load timestamps = the
run's clock) and orders the columns; ``create_table`` creates an empty table
folder when it does not exist yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sources import warehouse as W

DDL = {
    "reddit_posts": (
        "id string, run_date date, title string, selftext string, score int, num_comments int, "
        "created_utc timestamp_ntz, subreddit string, author string, url string, extracted_at timestamp_ntz, "
        "sentiment_score double, ai_related boolean"),
    "github_repos": (
        "id bigint, run_date date, name string, full_name string, description string, stars int, forks int, "
        "watchers int, language string, created_at timestamp_ntz, updated_at timestamp_ntz, size_kb int, "
        "open_issues int, extracted_at timestamp_ntz, ai_related boolean, topics array<string>"),
    "crypto_data": (
        "id string, run_date date, symbol string, name string, current_price decimal(20,8), market_cap bigint, "
        "market_cap_rank int, volume_24h bigint, price_change_24h decimal(10,4), price_change_7d decimal(10,4), "
        "last_updated timestamp_ntz, extracted_at timestamp_ntz, ai_related boolean"),
    "correlation_analysis": (
        "analysis_date date, reddit_ai_posts_count int, github_ai_repos_count int, crypto_ai_projects_count int, "
        "reddit_github_correlation decimal(5,4), reddit_crypto_correlation decimal(5,4), "
        "github_crypto_correlation decimal(5,4), analysis_timestamp timestamp_ntz"),
    "data_quality_metrics": (
        "table_name string, metric_name string, metric_value double, threshold_value double, status string, "
        "check_timestamp timestamp_ntz"),
}

KEYS = {
    "reddit_posts": ("id", "run_date"),
    "github_repos": ("id", "run_date"),
    "crypto_data": ("id", "run_date"),
    "correlation_analysis": ("analysis_date",),
    "data_quality_metrics": (),
}


def schema(table: str) -> StructType:
    """The table's Spark schema (parsed from its DDL; needs an active session)."""
    return StructType.fromDDL(DDL[table])


PARTITIONS = {"reddit_posts": "run_date", "github_repos": "run_date", "crypto_data": "run_date",
              "correlation_analysis": None, "data_quality_metrics": None}


def defaults(as_of: dt.datetime) -> dict:
    clock = F.lit(as_of).cast("timestamp_ntz")
    return {
        "run_date": F.lit(as_of.date()),
        "ai_related": F.lit(False),
        "extracted_at": clock,
        "analysis_timestamp": clock,
        "check_timestamp": clock,
    }


def conform_table(df: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """``df`` in the table's column order and types; absent or NULL columns with
    a default take it, other absent columns are NULL. A row without a key makes the
    write fail, so that none is lost unseen."""
    fill = defaults(as_of)
    cols = []
    for field in schema(table).fields:
        if field.name in df.columns:
            value = F.col(field.name).cast(field.dataType)
            if field.name in fill:
                value = F.coalesce(value, fill[field.name].cast(field.dataType))
        elif field.name in fill:
            value = fill[field.name].cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if field.name in KEYS[table]:
            value = F.coalesce(value, F.raise_error(f"{table} has a row without {field.name}").cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)


def create_table(spark: SparkSession, path: str, table: str) -> bool:
    """Create an empty table folder if none exists; True when it was created."""
    if W.table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema(table))
    W.write_table(empty, path, PARTITIONS[table])
    return True
