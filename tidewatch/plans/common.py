"""Shared pieces of the ready-made jobs: the run clock, enriched table loaders and
SQL fragments that state the flag and sentiment rules for DuckDB checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions import keywords
from tidewatch.functions.sentiment import Lexicon
from tidewatch.operators import enrich
from tidewatch.sources import tables as T

# The clock of the daily run the jobs report on: the end of the last snapshot day.
RUN_AS_OF = dt.datetime(2026, 12, 29, 23, 59, 59)
# The monitors run later, once the last landed pages are in.
FRESHNESS_AS_OF = dt.datetime(2026, 12, 31, 6, 0, 0)
MONITOR_AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def lexicon(spark: SparkSession, folder: str) -> Lexicon | DataFrame:
    return Lexicon.from_table(T.read_table(spark, folder, T.LEXICON))


def posts(spark: SparkSession, folder: str, sentiment: bool = True) -> DataFrame:
    df = enrich.flag_posts(T.read_table(spark, folder, T.POSTS))
    return enrich.score_posts(df, lexicon(spark, folder)) if sentiment else df


def repos(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.flag_repos(T.read_table(spark, folder, T.REPOS))


def coins(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.flag_coins(T.read_table(spark, folder, T.COINS))


# -- DuckDB statements of the same rules ------------------------------------

def _contains_any(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


POST_TEXT_SQL = "lower(coalesce(title, '') || ' ' || coalesce(selftext, ''))"
REPO_TEXT_SQL = "lower(coalesce(name, '') || ' ' || coalesce(description, ''))"
COIN_TEXT_SQL = "lower(coalesce(name, '') || ' ' || coalesce(id, ''))"
POST_FLAG_SQL = _contains_any(POST_TEXT_SQL, keywords.POST_KEYWORDS)
REPO_FLAG_SQL = _contains_any(REPO_TEXT_SQL, keywords.REPO_KEYWORDS)
COIN_FLAG_SQL = _contains_any(COIN_TEXT_SQL, keywords.COIN_KEYWORDS)


def flagged_posts_cte(source: str = "post_snapshots", name: str = "posts") -> str:
    return f"""flagged_{name} AS (
  SELECT *, {_contains_any('_t', keywords.POST_KEYWORDS)} AS ai_related
  FROM (SELECT *, {POST_TEXT_SQL} AS _t FROM {source})
)"""


def scored_posts_cte(source: str = "post_snapshots", name: str = "posts") -> str:
    """CTEs ending in ``scored_<name>``: the rows of ``source`` with ``ai_related``
    and ``sentiment_score``."""
    return flagged_posts_cte(source, name) + f""",
lexmap_{name} AS (
  SELECT map(list(word), list({{'k': kind, 'v': CASE WHEN kind = 'word' THEN polarity ELSE intensity END}})) AS m
  FROM lexicon
  WHERE kind IN ('word', 'intensifier', 'negation')
    AND (CASE WHEN kind = 'word' THEN polarity ELSE intensity END) IS NOT NULL
),
looked_up_{name} AS (
  SELECT p.*, list_transform(regexp_extract_all(p._t, '[\\p{{L}}\\p{{Nd}}'']+'), lambda x: l.m[x]) AS _lk
  FROM flagged_{name} p, lexmap_{name} l
),
contributions_{name} AS (
  SELECT *, list_filter(list_transform(_lk, lambda e, i:
      CASE WHEN e.k = 'word' THEN e.v
        * (CASE WHEN i > 1 AND _lk[i - 1].k = 'intensifier' THEN _lk[i - 1].v ELSE 1.0 END)
        * (CASE WHEN i > 1 AND _lk[i - 1].k = 'intensifier'
                THEN (CASE WHEN i > 2 AND _lk[i - 2].k = 'negation' THEN _lk[i - 2].v ELSE 1.0 END)
                ELSE (CASE WHEN i > 1 AND _lk[i - 1].k = 'negation' THEN _lk[i - 1].v ELSE 1.0 END) END)
      END), lambda x: x IS NOT NULL) AS _parts
  FROM looked_up_{name}
),
scored_{name} AS (
  SELECT * EXCLUDE (_t, _lk, _parts),
    CASE WHEN len(_parts) = 0 THEN 0.0
         ELSE greatest(-1.0, least(1.0, list_sum(_parts) / len(_parts))) END AS sentiment_score
  FROM contributions_{name}
)"""


FLAGGED_POSTS_CTE = flagged_posts_cte()

FLAGGED_REPOS_CTE = f"""flagged_repos AS (
  SELECT * EXCLUDE (_t), {_contains_any('_t', keywords.REPO_KEYWORDS)} AS ai_related
  FROM (SELECT *, lower(coalesce(name, '') || ' ' || coalesce(description, '')) AS _t FROM repo_snapshots)
)"""

FLAGGED_COINS_CTE = f"""flagged_coins AS (
  SELECT * EXCLUDE (_t), {_contains_any('_t', keywords.COIN_KEYWORDS)} AS ai_related
  FROM (SELECT *, lower(coalesce(name, '') || ' ' || coalesce(id, '')) AS _t FROM coin_snapshots)
)"""

SCORED_POSTS_CTE = scored_posts_cte()
