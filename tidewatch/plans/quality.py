"""Ready-made quality jobs: the four suites of the daily run, the gate, the count
comparison and a statistical range check. Suite results are appended to a
quality log (a Parquet table partitioned by check date)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import quality as Q
from tidewatch.operators import series as S
from tidewatch.plans import common as C
from tidewatch.plans import series as SP
from tidewatch.session import work_dir
from tidewatch.sources.schemas import conform_table
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W


def opened(load: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``load`` opens, or None if it is not there."""
    try:
        return load()
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def new_log(spark: SparkSession) -> str:
    return f"{work_dir(spark, 'quality')}/data_quality_metrics"


def save_results(spark: SparkSession, results: list[tuple], table_name: str, as_of: dt.datetime, log: str) -> None:
    """Append a table's check results to the quality log."""
    rows = conform_table(Q.log_rows(spark, results, table_name, as_of), "data_quality_metrics", as_of)
    W.append_rows(rows.withColumn("check_date", F.to_date("check_timestamp")), log, "check_date")


def run_suite(spark: SparkSession, load: Callable[[], DataFrame], suite: Q.Suite, as_of: dt.datetime,
              log_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Evaluate a suite over the table that ``load`` opens, append its results to
    the quality log, then (with ``enforce``) raise :class:`QualityGateError` if any
    check failed. A table that is not there is a FAIL, saved like any other."""
    df = opened(load)
    results = Q.evaluate(df, suite, as_of, exists=df is not None)
    save_results(spark, results, suite.table_name, as_of, log_dir or new_log(spark))
    if enforce:
        Q.enforce(results)
    return Q.results_frame(spark, results)


def run_table_suite(spark: SparkSession, path: str, suite: Q.Suite, as_of: dt.datetime,
                    log_dir: str | None = None, enforce: bool = True) -> DataFrame:
    """A suite over a stored warehouse table."""
    return run_suite(spark, lambda: W.read_table(spark, path), suite, as_of, log_dir, enforce)


def quality_suite_posts(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                        log_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Post table suite: existence, count, null shares, freshness, rules, score spread."""
    return run_suite(spark, lambda: C.posts(spark, folder), Q.POSTS_SUITE, as_of, log_dir, enforce)


def quality_suite_repos(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                        log_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Repository table suite: existence, count, null shares, freshness, rules, star spread."""
    return run_suite(spark, lambda: C.repos(spark, folder), Q.REPOS_SUITE, as_of, log_dir, enforce)


def quality_suite_coins(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                        log_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Coin table suite: existence, count, null shares, freshness, price rules and spread."""
    return run_suite(spark, lambda: C.coins(spark, folder), Q.COINS_SUITE, as_of, log_dir, enforce)


def quality_suite_summary(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                          log_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """Daily summary suite: existence, count, null shares and correlation range."""
    return run_suite(spark, lambda: SP.build_summary(spark, folder, as_of).select(*S.STORED_SUMMARY_COLS), Q.SUMMARY_SUITE, as_of, log_dir, enforce)


def quality_gate_summary(spark: SparkSession, folder: str, as_of: dt.datetime = C.RUN_AS_OF,
                         enforce: bool = False) -> DataFrame:
    """Gate over the post suite: totals by status, failing checks and the verdict."""
    results = quality_suite_posts(spark, folder, as_of)
    summary = Q.gate_summary(results)
    if enforce:
        Q.enforce([(r.check_name, r.status) for r in results.collect()])
    return summary


def compare_counts(spark: SparkSession, folder: str, baseline: int = 50) -> DataFrame:
    """Post table record count against a fixed baseline of 50."""
    return Q.compare_counts(T.read_table(spark, folder, T.POSTS), baseline)


COMPARE_COUNTS_SQL = """SELECT count(*) AS source_count, 50::BIGINT AS baseline_count,
       CASE WHEN count(*) < 50 THEN 'WARNING' ELSE 'PASS' END AS status FROM post_snapshots"""


def price_change_range_check(spark: SparkSession, folder: str, min_value: float | None = -100.0,
                             max_value: float | None = 1000.0) -> DataFrame:
    """Coin 24-hour changes outside [-100, 1000], with the observed extremes."""
    return Q.range_check(T.read_table(spark, folder, T.COINS), "price_change_range", "price_change_24h",
                         min_value, max_value)


PRICE_CHANGE_RANGE_CHECK_SQL = """SELECT 'statistical_price_change_range' AS check_name,
       count(*) FILTER (WHERE price_change_24h < -100 OR price_change_24h > 1000)::DOUBLE AS metric_value,
       min(price_change_24h)::DOUBLE AS observed_min, max(price_change_24h)::DOUBLE AS observed_max,
       CASE WHEN count(*) FILTER (WHERE price_change_24h < -100 OR price_change_24h > 1000) = 0
            THEN 'PASS' ELSE 'WARNING' END AS status
FROM coin_snapshots"""


# Warehouse names of the snapshot tables; any other table goes by its own name.
WAREHOUSE_NAMES = {"reddit_posts": T.POSTS, "github_repos": T.REPOS, "crypto_data": T.COINS}
# Checks by table and name, as a user writes them. Two of them cannot succeed: no
# table has news, and repositories have no licence column.
USER_CHECKS = {
    "reddit_posts": {
        "authors": "SELECT count(DISTINCT author) FROM reddit_posts",
        "titled": "SELECT count_if(title IS NULL) = 0 FROM reddit_posts",
    },
    "github_repos": {
        "licensed": "SELECT count(licence) FROM github_repos",
        "rust": "SELECT count_if(language = 'Rust') FROM github_repos",
    },
    "crypto_data": {"early_price": "SELECT max(current_price) FROM crypto_data WHERE run_date < DATE'2000-01-01'"},
    "news_articles": {"items": "SELECT count(*) FROM news_articles"},
}


def user_check_run(spark: SparkSession, folder: str, checks: dict[str, dict[str, str]] = USER_CHECKS,
                   as_of: dt.datetime = C.RUN_AS_OF, log_dir: str | None = None) -> DataFrame:
    """Run a user's SQL checks over several tables and log every result.

    ``checks`` maps a table to its checks, each a query of one value over the
    listed tables by name. A missing table fails and skips its checks; a broken
    check is a warning with the error in its message. Neither stops the others.
    The tables stay registered as temporary views.
    """
    log = log_dir or new_log(spark)
    tables = {name: opened(lambda: T.read_table(spark, folder, WAREHOUSE_NAMES.get(name, name))) for name in checks}
    for name, df in tables.items():
        if df is not None:
            df.createOrReplaceTempView(name)
    done = []
    for name, df in tables.items():
        results = [Q.table_exists(name, df is not None)]
        if df is not None:
            results += [Q.sql_check(spark, check, text) for check, text in checks[name].items()]
        save_results(spark, results, name, as_of, log)
        done += [(name, *result) for result in results]
    return spark.createDataFrame(
        done, "table_name string, check_name string, status string, message string, metric_value double, threshold double")
