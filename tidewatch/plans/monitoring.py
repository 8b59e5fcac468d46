"""Ready-made monitoring jobs: table freshness, check-history performance,
failure alerts and daily pass rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import monitor as M
from tidewatch.operators.comparison import compare_snapshots, rank_drift
from tidewatch.plans import common as C
from tidewatch.session import work_dir
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

FRESH_TS = C.FRESHNESS_AS_OF.isoformat(sep=" ")
MONITOR_TS = C.MONITOR_AS_OF.isoformat(sep=" ")


def freshness_monitor(spark: SparkSession, folder: str, as_of: dt.datetime = C.FRESHNESS_AS_OF,
                      report_dir: str | None = None) -> DataFrame:
    """Per entity table: records, newest extraction, age in hours, stale alert; alert lines saved."""
    tables = {T.LOG_NAMES[name]: T.read_table(spark, folder, name).select("extracted_at")
              for name in T.SNAPSHOT_TABLES}
    out = W.settled(M.freshness(tables, as_of))
    alerts = out.where("alert").select(F.col("alert_line").alias("report"))
    W.write_report(alerts, report_dir or f"{work_dir(spark, 'reports')}/freshness")
    return out


# The figures of the freshness monitor (its alert lines are free text).
FRESHNESS_MONITOR_FIGURES_SQL = " UNION ALL ".join(
    f"""SELECT '{log}' AS table_name, count(*) AS total_records,
       max(extracted_at) FILTER (WHERE extracted_at <= TIMESTAMP '{FRESH_TS}') AS latest_data,
       epoch_us(TIMESTAMP '{FRESH_TS}' - latest_data) / 3.6e9 AS hours_old,
       coalesce(hours_old > 25, true) AS alert
FROM {name}""" for name, log in T.LOG_NAMES.items())


def quality_performance_monitor(spark: SparkSession, folder: str, as_of: dt.datetime = C.MONITOR_AS_OF,
                                report_dir: str | None = None) -> DataFrame:
    """Per checked table over the last 24 hours: checks, mean metric, failures; lines saved."""
    out = W.settled(M.quality_rollup(T.read_table(spark, folder, T.CHECKS), as_of))
    W.write_report(out.orderBy("table_name").select(F.col("report_line").alias("report")),
                   report_dir or f"{work_dir(spark, 'reports')}/performance")
    return out


# The figures of the performance monitor (its report lines are free text).
QUALITY_PERFORMANCE_MONITOR_FIGURES_SQL = f"""SELECT table_name, count(*) AS total_checks,
       avg(metric_value) AS avg_metric_value, count(*) FILTER (WHERE status = 'FAIL') AS failed_checks
FROM check_history
WHERE check_timestamp BETWEEN TIMESTAMP '{MONITOR_TS}' - INTERVAL 24 HOUR AND TIMESTAMP '{MONITOR_TS}'
GROUP BY table_name"""


def failure_alert(spark: SparkSession, folder: str, as_of: dt.datetime = C.MONITOR_AS_OF) -> DataFrame:
    """Whether the last day's failed checks across all tables exceed five."""
    return M.failure_alert(T.read_table(spark, folder, T.CHECKS), as_of)


FAILURE_ALERT_SQL = f"""SELECT count(*) FILTER (WHERE status = 'FAIL') AS total_failures,
       count(*) FILTER (WHERE status = 'FAIL') > 5 AS alert
FROM check_history
WHERE check_timestamp BETWEEN TIMESTAMP '{MONITOR_TS}' - INTERVAL 24 HOUR AND TIMESTAMP '{MONITOR_TS}'"""


def quality_pass_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and day of the check history: checks, passes, warnings, failures, pass rate."""
    return M.pass_rate_daily(T.read_table(spark, folder, T.CHECKS))


QUALITY_PASS_RATE_DAILY_SQL = """SELECT table_name, check_timestamp::DATE AS day, count(*) AS checks,
       count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'PASS') / count(*) AS pass_rate
FROM check_history GROUP BY ALL"""


# The monitoring run comes every six hours; this is the last one of the data.
MONITORING_RUN_AS_OF = dt.datetime(2026, 12, 31, 18, 0, 0)


def monitoring_run(spark: SparkSession, folder: str, as_of: dt.datetime = MONITORING_RUN_AS_OF,
                   report_dir: str | None = None) -> DataFrame:
    """The monitoring run: freshness of every entity table, the last day's checks
    per table, and their failures together. Rows (monitor, table_name, records,
    value, alert), where value is the age in hours or the number of failed checks.
    If one monitor fails, the other still reports before the error is raised."""
    reports = report_dir or work_dir(spark, "reports")
    rows, failed = [], []
    try:
        for r in freshness_monitor(spark, folder, as_of, f"{reports}/freshness").collect():
            rows.append(("freshness", r.table_name, r.total_records, r.hours_old, r.alert))
    except Exception as err:
        failed.append(err)
    try:
        checked = quality_performance_monitor(spark, folder, as_of, f"{reports}/performance").collect()
        rows += [("quality", r.table_name, r.total_checks, float(r.failed_checks), None) for r in checked]
        alert = failure_alert(spark, folder, as_of).first()
        rows.append(("failures", "all", sum(r.total_checks for r in checked), float(alert.total_failures), alert.alert))
    except Exception as err:
        failed.append(err)
    if failed:
        raise failed[0]
    return spark.createDataFrame(rows, "monitor string, table_name string, records long, value double, alert boolean")


_RUN_TS = MONITORING_RUN_AS_OF.isoformat(sep=" ")
MONITORING_RUN_SQL = f"""WITH recent AS (
  SELECT * FROM check_history
  WHERE check_timestamp BETWEEN TIMESTAMP '{_RUN_TS}' - INTERVAL 24 HOUR AND TIMESTAMP '{_RUN_TS}'),
fresh AS ({FRESHNESS_MONITOR_FIGURES_SQL.replace(FRESH_TS, _RUN_TS)})
SELECT 'freshness' AS monitor, table_name, total_records AS records, hours_old AS value, alert FROM fresh
UNION ALL
SELECT 'quality', table_name, count(*), count(*) FILTER (WHERE status = 'FAIL'), NULL FROM recent GROUP BY table_name
UNION ALL
SELECT 'failures', 'all', count(*), count(*) FILTER (WHERE status = 'FAIL'),
       count(*) FILTER (WHERE status = 'FAIL') > 5 FROM recent"""


def snapshot_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot table and run date: records added, removed and changed since the
    run date before, to notice a load that lost or doubled its source."""
    parts = [compare_snapshots(T.read_table(spark, folder, name), name) for name in T.SNAPSHOT_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _comparison_sql(name: str, columns: str) -> str:
    changed = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in columns.split())
    return f"""SELECT '{name}' AS table_name, day AS run_date, any_value(p) AS previous_date, count(n_id) AS records,
       count(o_id) AS previous_records, count(*) FILTER (WHERE o_id IS NULL) AS added,
       count(*) FILTER (WHERE n_id IS NULL) AS removed,
       count(*) FILTER (WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND differs) AS changed,
       100.0::DOUBLE * abs(count(n_id) - count(o_id)) / count(o_id) AS difference_percentage,
       CASE WHEN 100.0::DOUBLE * abs(count(n_id) - count(o_id)) / count(o_id) > 75 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (
  WITH t AS (SELECT DISTINCT * FROM {name}),
  d AS (SELECT run_date AS day, lag(run_date) OVER (ORDER BY run_date) AS p FROM (SELECT DISTINCT run_date FROM t)),
  n AS (SELECT t.*, day, p FROM t JOIN d ON d.day = t.run_date WHERE p IS NOT NULL),
  o AS (SELECT t.*, day, p FROM t JOIN d ON d.p = t.run_date)
  SELECT coalesce(n.day, o.day) AS day, coalesce(n.p, o.p) AS p, n.id AS n_id, o.id AS o_id, ({changed}) AS differs
  FROM n FULL JOIN o ON n.id = o.id AND n.day = o.day)
GROUP BY day"""


SNAPSHOT_COMPARISON_SQL = " UNION ALL ".join(_comparison_sql(name, columns) for name, columns in {
    "post_snapshots": "title selftext score num_comments created_utc subreddit author url",
    "repo_snapshots": "name full_name description stars forks watchers language created_at updated_at size_kb open_issues topics",
    "coin_snapshots": "symbol name current_price market_cap market_cap_rank volume_24h price_change_24h price_change_7d last_updated",
}.items())


def coin_rank_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl of the coin market: coins listed on two adjacent pages, and how far
    their rank moved between the requests."""
    return rank_drift(T.read_table(spark, folder, "market_crawls"))
