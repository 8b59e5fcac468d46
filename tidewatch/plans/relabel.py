"""Flagging the stored history anew after the keyword list was edited."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.keywords import keyword_flag
from tidewatch.operators.moments import refresh_moments, summary_of_moments
from tidewatch.plans import common as C
from tidewatch.plans import series as SP
from tidewatch.session import work_dir
from tidewatch.sources import snapshots as SN
from tidewatch.sources import warehouse as W

#: One list for all three sources, matched as whole words.
NEW_KEYWORDS = ("ai", "llm", "machine learning", "deep learning", "neural", "nlp", "computer vision", "inference", "agent", "pytorch", "tensorflow")
#: Where each source's text stands, and its table.
SOURCES = {"posts": (("title", "selftext"), SN.POSTS), "repos": (("name", "description"), SN.REPOS), "coins": (("name", "id"), SN.COINS)}
BEFORE = "ai_related_before"
DONE = ".done"
#: The most files that a day's snapshots are dealt out to.
FILES = 16


def _finished(spark: SparkSession, version: str, name: str) -> str | None:
    """The folder of a table that was written in full, if there is one."""
    return next((d for d in W.list_dirs(spark, version) if d.rsplit("/", 1)[-1].startswith(f"{name}-") and W.path_exists(spark, d + DONE)), None)


def _write_once(spark: SparkSession, version: str, name: str, df: DataFrame, partition_col: str | None = None) -> DataFrame:
    """``df`` stored under ``version``, or what an earlier run stored there. Each
    attempt has a folder of its own, and only a finished one is ever read."""
    path = _finished(spark, version, name)
    if path is None:
        path = f"{version}/{name}-{uuid.uuid4().hex}"
        W.write_table(df, path, partition_col)
        W.touch(spark, path + DONE)
    return W.read_table(spark, path)


def relabel_history(spark: SparkSession, sources: dict[str, DataFrame], keywords: Sequence[str], target: str,
                    as_of: dt.datetime = C.RUN_AS_OF, whole_word: bool = True) -> str:
    """Store all snapshots with flags by ``keywords``, and the daily summary that
    follows from them. Returns the folder of this version.

    ``sources`` maps posts, repos and coins to their snapshots with the old
    ``ai_related``. Every keyword list has a folder of its own under ``target``; a
    run that was stopped goes on with the first table that isn't finished. The old
    tables stay as they are, so readers have either all old or all new flags: the
    version counts once its summary is there (see :func:`relabelled`).
    """
    words = sorted({k.lower() for k in keywords})
    version = f"{target}/keywords-{sha256(repr((words, whole_word)).encode()).hexdigest()[:16]}"
    stored = {}
    for source, df in sources.items():
        text, spec = SOURCES[source]
        flagged = df.withColumns({BEFORE: F.coalesce("ai_related", F.lit(False)), "ai_related": keyword_flag(text, words, whole_word)})
        rows = SN.stored_form(flagged, spec, BEFORE).repartition(SN.PARTITION, F.xxhash64("id") % FILES)
        stored[source] = _write_once(spark, version, spec.name, rows, SN.PARTITION)
    if _finished(spark, version, "correlation_analysis") is None:
        moments = refresh_moments(spark, f"{version}/moments/{uuid.uuid4().hex}", stored)
        _write_once(spark, version, "correlation_analysis", summary_of_moments(moments, as_of))
    return version


def relabelled(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The tables of a finished version by name, with the summary."""
    names = [spec.name for _, spec in SOURCES.values()] + ["correlation_analysis"]
    paths = {name: _finished(spark, version, name) for name in names}
    if None in paths.values():
        raise ValueError(f"{version} is not finished")
    return {name: W.read_table(spark, path) for name, path in paths.items()}


def flag_changes(df: DataFrame, source: str) -> DataFrame:
    """Per run date: rows flagged before and after, gained and lost."""
    old, new = F.col(BEFORE), F.col("ai_related")
    return df.groupBy(F.lit(source).alias("source"), "run_date").agg(
        F.count("*").alias("records"), F.count_if(old).alias("flagged_before"), F.count_if(new).alias("flagged_after"),
        F.count_if(new & ~old).alias("gained"), F.count_if(old & ~new).alias("lost"))


def keyword_list_change(spark: SparkSession, folder: str, keywords: Sequence[str] = NEW_KEYWORDS, target: str | None = None) -> DataFrame:
    """What an edited keyword list changes per source and run date. The new flags
    and the daily summary built from them are stored under ``target``."""
    sources = {"posts": C.posts(spark, folder), "repos": C.repos(spark, folder), "coins": C.coins(spark, folder)}
    tables = relabelled(spark, relabel_history(spark, sources, keywords, target or work_dir(spark, "relabelled")))
    return reduce(DataFrame.unionByName, [flag_changes(tables[spec.name], source) for source, (_, spec) in SOURCES.items()])


def _whole_word_sql(text: str) -> str:
    return f"regexp_matches({text}, '(^|[^\\p{{L}}\\p{{Nd}}])({'|'.join(NEW_KEYWORDS)})($|[^\\p{{L}}\\p{{Nd}}])')"


KEYWORD_LIST_CHANGE_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, run_date, count(*) AS records, count(*) FILTER (WHERE old) AS flagged_before,
       count(*) FILTER (WHERE new) AS flagged_after, count(*) FILTER (WHERE new AND NOT old) AS gained,
       count(*) FILTER (WHERE old AND NOT new) AS lost
FROM (SELECT run_date, {flag} AS old, {_whole_word_sql(text)} AS new FROM {table}) GROUP BY run_date"""
    for source, table, text, flag in (
        ("posts", "post_snapshots", C.POST_TEXT_SQL, C.POST_FLAG_SQL), ("repos", "repo_snapshots", C.REPO_TEXT_SQL, C.REPO_FLAG_SQL),
        ("coins", "coin_snapshots", C.COIN_TEXT_SQL, C.COIN_FLAG_SQL)))


def daily_summary_refresh(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF, table: str | None = None) -> DataFrame:
    """The daily summary after the newest day was loaded again: its moments are
    taken anew, those of all other days come from the ``table`` of stored moments."""
    posts, repos, coins = SP.summary_inputs(spark, folder)
    sources = {"posts": posts, "repos": repos, "coins": coins}
    table = table or f"{work_dir(spark, 'moments')}/daily_moments"
    if not W.table_exists(spark, table):
        refresh_moments(spark, table, sources)
    return summary_of_moments(refresh_moments(spark, table, sources, [as_of.date()]), as_of)


DAILY_SUMMARY_REFRESH_SQL = SP.DAILY_SUMMARY_BUILD_SQL
