"""Make up the daily loads that an outage left undone, one run per landing day.

Each run merges the pages that landed on its day into the three snapshot tables,
then rebuilds the daily summary where a date, or the window behind it, changed.
What a run finds is saved before its tables change, and a marker ends the run. A
stopped series therefore goes on with its first unfinished run and reports the
same figures, and a finished series that is started again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import series as S
from tidewatch.plans import common as C
from tidewatch.plans import loads as L
from tidewatch.session import work_dir
from tidewatch.sources import snapshots as SN
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

#: Days of history behind each row of the summary.
WINDOW = 30


def merge_counts(good: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: the accepted records, how many of their keys ``stored`` lacks and
    has, and their run dates. NULL ids count as equal."""
    keys = good.groupBy("id", F.to_date("fetched_at").alias("run_date")).agg(F.count(F.lit(1)).alias("n"))
    known = W.touched_rows(stored.select("id", "run_date"), keys, "run_date").distinct().withColumn("here", F.lit(True)).alias("s")
    same = F.col("k.id").eqNullSafe(F.col("s.id")) & (F.col("k.run_date") == F.col("s.run_date"))
    return keys.alias("k").join(known, same, "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.count_if(F.col("here").isNull()).alias("inserted"),
        F.count_if(F.col("here").isNotNull()).alias("updated"), F.collect_set("k.run_date").alias("run_dates"))


def _saved_counts(spark: SparkSession, path: str) -> Row | None:
    """The row of the attempt that was saved whole, if any."""
    whole = [d for d in W.list_dirs(spark, path) if W.path_exists(spark, f"{d}/_SUCCESS")]
    return spark.read.parquet(whole[0]).first() if whole else None


def _counter(spark: SparkSession, stored: DataFrame, path: str) -> Callable[[DataFrame], None]:
    return lambda good: merge_counts(good, stored).coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}")


def rebuild_summary(spark: SparkSession, warehouse: str, dates: set[dt.date], as_of: dt.datetime) -> None:
    """Rebuild the summary of ``dates`` and of later dates whose window holds one of
    them; all of it if there is none yet."""
    table = f"{warehouse}/correlation_analysis"
    W.repair(spark, table, None)
    sources = [SN.read_snapshots(spark, L.table_path(warehouse, source), spec) for source, spec in L.SPECS.items()]
    if not W.table_exists(spark, table):
        summary = S.daily_summary(*sources, as_of, WINDOW)
    elif dates:
        changed = sorted({d + dt.timedelta(days=i) for d in dates for i in range(WINDOW + 1)})
        first = changed[0] - dt.timedelta(days=WINDOW)
        recent = [df.where(F.col("run_date").between(F.lit(first), F.lit(changed[-1]))) for df in sources]
        summary = S.daily_summary(*recent, as_of, WINDOW).where(F.col("analysis_date").isin(changed))
    else:
        return
    W.upsert_by_key(spark, table, summary.select(*S.STORED_SUMMARY_COLS), "analysis_date", keep_first=("analysis_timestamp",))


def catch_up_runs(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Run the missed loads in order of landing day; a row per run day and source
    with the accepted records and the keys that were inserted and updated."""
    warehouse = warehouse or work_dir(spark, "warehouse")
    lexicon = C.lexicon(spark, folder)
    pages = {source: T.read_table(spark, folder, name) for source, name in L.PAGE_TABLES.items()}
    paths = {source: L.ensure_table(spark, folder, warehouse, source, lexicon) for source in pages}
    landed = reduce(DataFrame.unionByName, [df.select(F.lit(source).alias("source"), F.to_date("landed_at").alias("day")) for source, df in pages.items()])
    landed = {(r.day, r.source) for r in landed.where("day is not null").distinct().collect()}  # one row per day and source
    report = []
    for day in sorted({day for day, _ in landed}):
        run = f"{warehouse}/_catch_up/{day}"
        finished, dates = W.path_exists(spark, f"{run}/finished"), set()
        for source, path in paths.items():
            if (day, source) not in landed:
                report.append((day, source, 0, 0, 0))
                continue
            counts = _saved_counts(spark, f"{run}/{source}")
            if not finished:
                # Saved counts are from before the merge; merging again changes nothing.
                count = None if counts else _counter(spark, SN.read_snapshots(spark, path, L.SPECS[source]), f"{run}/{source}")
                # a range of the stored column: files without pages of the day are skipped
                midnight = F.lit(day).cast("timestamp_ntz")
                of_day = pages[source].where((F.col("landed_at") >= midnight) & (F.col("landed_at") < midnight + F.expr("INTERVAL 1 DAY")))
                L.load_pages(spark, of_day, source, path, lexicon, f"{warehouse}/quarantine/{source}", count)
                counts = counts or _saved_counts(spark, f"{run}/{source}")
            dates |= set(counts.run_dates)
            report.append((day, source, counts.records, counts.inserted, counts.updated))
        if not finished:
            rebuild_summary(spark, warehouse, dates, dt.datetime.combine(day, dt.time(23, 59, 59)))
            W.touch(spark, f"{run}/finished")
    return spark.createDataFrame(report, "run_day date, source string, records long, inserted long, updated long")
