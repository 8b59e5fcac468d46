"""Checking a restored backup against the original tables before the daily runs resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import quality as Q
from tidewatch.operators.reconcile import Ranges, reconcile
from tidewatch.plans import common as C
from tidewatch.plans.quality import new_log, save_results
from tidewatch.sources import warehouse as W

BY_RECORD = Ranges(("id", "run_date"), period="run_date", levels=1)


def compare_restored(spark: SparkSession, tables: dict[str, tuple[DataFrame, DataFrame]], ranges: Ranges = BY_RECORD,
                     max_percentage: float = 5.0, as_of: dt.datetime = C.RUN_AS_OF, log_dir: str | None = None) -> DataFrame:
    """Every record that differs between an original table and its restored copy:
    table_name, the keys (``id`` as text) and the difference.

    ``tables`` maps a name to both sides. The quality log gets one result per
    table: the share of differing keys in percent of the original's rows, with a
    WARNING above ``max_percentage``.
    """
    log = log_dir or new_log(spark)
    found = None
    for name, (original, restored) in tables.items():
        differing = W.stored(reconcile(original, restored, ranges), "differences")
        keys, rows = differing.count(), original.count()
        share = 100.0 * keys / max(rows, 1)
        status = Q.WARNING if share > max_percentage else Q.PASS
        save_results(spark, [("restored_difference_percentage", status, f"{keys} keys differ", share, max_percentage)], name, as_of, log)
        named = differing.withColumn("id", F.col("id").cast("string")) if "id" in ranges.keys else differing
        named = named.select(F.lit(name).alias("table_name"), *named.columns)
        found = named if found is None else found.unionByName(named)
    return found
