"""Pipeline health: table freshness, check-history rollups and failure alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.enrich import filter_recent, ts


def freshness(tables: dict[str, DataFrame], as_of: dt.datetime, threshold_hours: float = 25.0) -> DataFrame:
    """Per table: all rows, newest extraction visible at ``as_of``, its age in
    hours and a stale alert (strictly above the threshold, or no data at all)."""
    out = None
    for name, df in tables.items():
        visible = F.col("extracted_at") <= ts(as_of)
        row = df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.max(F.when(visible, F.col("extracted_at"))).alias("latest_data"),
        ).select(F.lit(name).alias("table_name"), "total_records", "latest_data")
        out = row if out is None else out.unionByName(row)
    hours = F.timestamp_diff("MICROSECOND", F.col("latest_data"), ts(as_of)) / F.lit(3.6e9)
    out = out.withColumn("hours_old", hours).withColumn(
        "alert", F.coalesce(F.col("hours_old") > threshold_hours, F.lit(True)))
    line = F.when(
        F.col("alert"),
        F.when(F.col("hours_old").isNull(),
               F.format_string("ALERT %s has no data (threshold %.0f hours)", F.col("table_name"),
                               F.lit(threshold_hours)))
        .otherwise(F.format_string("ALERT %s data is %.1f hours old (threshold %.0f hours)", F.col("table_name"),
                                   F.round(F.col("hours_old"), 1), F.lit(threshold_hours))))
    return out.withColumn("alert_line", line)


def quality_rollup(checks: DataFrame, as_of: dt.datetime, hours: float = 24.0) -> DataFrame:
    """Per checked table over the last ``hours``: checks, mean metric, failures,
    and a one-line report."""
    recent = filter_recent(checks, "check_timestamp", as_of, hours=hours)
    out = recent.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.avg("metric_value").alias("avg_metric_value"),
        F.count_if(F.col("status") == "FAIL").alias("failed_checks"),
    )
    line = F.format_string("%s: %d checks, %d failed, mean metric %s", F.col("table_name"), F.col("total_checks"),
                           F.col("failed_checks"),
                           F.coalesce(F.format_string("%.2f", F.round("avg_metric_value", 2)), F.lit("n/a")))
    return out.withColumn("report_line", line)


def failure_alert(checks: DataFrame, as_of: dt.datetime, hours: float = 24.0, max_failures: int = 5) -> DataFrame:
    """One row: failed checks in the last ``hours`` and whether they exceed the limit."""
    recent = filter_recent(checks, "check_timestamp", as_of, hours=hours)
    total = recent.agg(F.count_if(F.col("status") == "FAIL").alias("total_failures"))
    return total.withColumn("alert", F.col("total_failures") > max_failures)


def pass_rate_daily(checks: DataFrame) -> DataFrame:
    """Per table and check day: checks and counts by status, with the pass rate."""
    return checks.groupBy("table_name", F.to_date("check_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARNING").alias("warnings"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
    ).withColumn("pass_rate", F.col("passed") / F.col("checks"))
