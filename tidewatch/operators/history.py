"""Runs in ordered records: incidents of failing checks, and versions of a profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incidents(checks: DataFrame) -> DataFrame:
    """One row per longest run of bad results of one check.

    A check is a table and a metric. Its results at one time count as one, which is
    good only if all of them passed, so repeated rows change nothing. The good
    result that follows a run ends it; until then ``recovered_at`` is NULL. A
    missing status counts as bad.
    """
    check = ["table_name", "metric_name"]
    results = checks.groupBy(*check, "check_timestamp").agg(
        F.bool_and(F.coalesce(F.col("status") == "PASS", F.lit(False))).alias("good"),
        F.bool_or(F.coalesce(F.col("status") == "FAIL", F.lit(False))).alias("failed"),
    )
    # a good result belongs to the run before it
    earlier = Window.partitionBy(*check).orderBy("check_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    runs = results.withColumn("run", F.coalesce(F.count_if("good").over(earlier), F.lit(0)))
    found = runs.groupBy(*check, "run").agg(
        F.min(F.when(~F.col("good"), F.col("check_timestamp"))).alias("opened_at"),
        F.max(F.when(F.col("good"), F.col("check_timestamp"))).alias("recovered_at"),
        F.count_if(~F.col("good")).alias("bad_results"),
        F.when(F.bool_or("failed"), F.lit("FAIL")).otherwise(F.lit("WARNING")).alias("worst_status"),
    )
    return found.where("bad_results > 0").drop("run")


def notices(found: DataFrame) -> DataFrame:
    """Rows (table_name, metric_name, event, at, opened_at): one when an incident
    opens and one when it recovers. They don't change while an incident lasts."""
    events = F.array(F.struct(F.lit("opened").alias("event"), F.col("opened_at").alias("at")),
                     F.struct(F.lit("recovered").alias("event"), F.col("recovered_at").alias("at")))
    return found.select("table_name", "metric_name", F.inline(events), "opened_at").where("at is not null")


def versions(snapshots: DataFrame, profile: Sequence[str], current: DataFrame | None = None) -> DataFrame:
    """One row per longest run of consecutive snapshots of an id with equal profiles.

    Rows (id, version, valid_from, valid_to, snapshots, profile). NULL equals only
    NULL. ``current`` holds the latest version of each id from earlier snapshots,
    all of them older than the given ones: it is continued, or followed by the next
    version, so a further day needs no earlier day's snapshots.
    """
    rows = snapshots.select("id", "run_date", F.lit(None).cast("int").alias("version"), F.lit(1).cast("long").alias("snapshots"), F.struct(*profile).alias("profile"))
    if current is not None:
        rows = rows.unionByName(current.select("id", F.col("valid_from").alias("run_date"), "version", "snapshots", F.struct(*profile).alias("profile")))
    in_order = Window.partitionBy("id").orderBy("run_date")
    begins = F.lag("run_date").over(in_order).isNull() | ~F.col("profile").eqNullSafe(F.lag("profile").over(in_order))
    placed = rows.withColumn("begins", begins.cast("int"))
    known = F.coalesce(F.first("version").over(in_order), F.lit(1))
    numbered = placed.withColumn("version", (known + F.sum("begins").over(in_order) - 1).cast("int"))
    found = numbered.groupBy("id", "version").agg(F.min("run_date").alias("valid_from"), F.sum("snapshots").alias("snapshots"), F.first("profile").alias("profile"))
    valid_to = F.date_sub(F.lead("valid_from").over(Window.partitionBy("id").orderBy("version")), 1)
    return found.select("id", "version", "valid_from", valid_to.alias("valid_to"), "snapshots", "profile.*")
