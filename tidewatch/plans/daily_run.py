"""The whole daily run over a warehouse folder.

1. Load the landed pages of posts, repositories and coins into their snapshot
   tables (quarantining bad pages and records).
2. Build the cross-source daily summary from the loaded tables and upsert it.
3. Run the post, repository and coin quality suites, then the summary suite and
   the post count comparison. Every suite appends its results to the quality
   log before its gate is applied; a failed gate stops the later steps but
   leaves the loaded data in place.
4. Write the daily report.

The result is the run log: one row per step with its status and a detail.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import quality as Q
from tidewatch.operators import series as S
from tidewatch.plans import common as C
from tidewatch.plans import loads as L
from tidewatch.plans.quality import run_suite
from tidewatch.session import work_dir
from tidewatch.sources import snapshots as SN
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

RUN_LOG = "step string, status string, detail string"


def daily_run(spark: SparkSession, folder: str, warehouse: str | None = None,
              as_of: dt.datetime = C.RUN_AS_OF) -> DataFrame:
    warehouse = warehouse or work_dir(spark, "warehouse")
    lexicon = C.lexicon(spark, folder)
    log: list[tuple[str, str, str]] = []
    paths = {}
    for source in ("posts", "repos", "coins"):
        lex = lexicon if source == "posts" else None
        paths[source] = L.ensure_table(spark, folder, warehouse, source, lex)
        pages = T.read_table(spark, folder, L.PAGE_TABLES[source])
        L.load_pages(spark, pages, source, paths[source], lex, f"{warehouse}/quarantine/{source}")
        log.append((f"load_{source}", "done", f"upserted into {paths[source]}"))

    posts = SN.read_snapshots(spark, paths["posts"], SN.POSTS)
    repos = SN.read_snapshots(spark, paths["repos"], SN.REPOS)
    coins = SN.read_snapshots(spark, paths["coins"], SN.COINS)
    summary_path = f"{warehouse}/correlation_analysis"
    summary = S.daily_summary(posts, repos, coins, as_of).select(*S.STORED_SUMMARY_COLS)
    W.upsert_by_key(spark, summary_path, summary, "analysis_date", keep_first=("analysis_timestamp",))
    log.append(("summary_upsert", "done", f"upserted into {summary_path}"))

    quality_log = f"{warehouse}/data_quality_metrics"
    stages = [
        ("quality_posts", lambda: SN.read_snapshots(spark, paths["posts"], SN.POSTS), Q.POSTS_SUITE),
        ("quality_repos", lambda: SN.read_snapshots(spark, paths["repos"], SN.REPOS), Q.REPOS_SUITE),
        ("quality_coins", lambda: SN.read_snapshots(spark, paths["coins"], SN.COINS), Q.COINS_SUITE),
        ("quality_summary", lambda: W.read_table(spark, summary_path).select(*S.STORED_SUMMARY_COLS), Q.SUMMARY_SUITE),
    ]
    stopped = None
    for i, (step, load, suite) in enumerate(stages):
        # The three table suites run side by side; a failure among them stops
        # the summary suite and everything after it.
        if stopped and i >= 3:
            log.append((step, "skipped", f"stopped by {stopped}"))
            continue
        try:
            run_suite(spark, load, suite, as_of, quality_log, enforce=True)
            log.append((step, "passed", f"results appended to {quality_log}"))
        except Q.QualityGateError as err:
            log.append((step, "failed", str(err)))
            stopped = stopped or step

    if stopped:
        log.append(("compare_counts", "skipped", f"stopped by {stopped}"))
        log.append(("daily_report", "skipped", f"stopped by {stopped}"))
    else:
        counts = Q.compare_counts(posts).collect()[0]
        log.append(("compare_counts", counts.status.lower(),
                    f"{counts.source_count} posts against a baseline of {counts.baseline_count}"))
        report = S.daily_report(W.read_table(spark, summary_path), as_of)
        report_path = f"{warehouse}/reports/daily_insights/{as_of:%Y-%m-%d}-{uuid.uuid4().hex[:8]}"
        W.write_report(report, report_path)
        log.append(("daily_report", "done", f"written to {report_path}"))
    return spark.createDataFrame(log, RUN_LOG).withColumn("run_date", F.lit(as_of.date()))


def daily_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The complete daily run; returns its step log."""
    return daily_run(spark, folder)
