"""Any page of a ranking, however deep, without sorting the group.

The rows are dealt out once into ranges of ranks, each a partition of the stored
table, and a small table counts what each group has in each range. These counts say
which ranges hold a page, so only those are read and sorted. A very large group
spreads over many ranges, and no task gets more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.sources import warehouse as W

RANGE = "rank_range"


def build_rank_index(df: DataFrame, path: str, by: Sequence[str], order: Sequence[Column], ranges: int | None = None) -> None:
    """Store ``df`` under ``path``, ranked by ``order`` within each group of ``by``.

    ``order`` must tell all rows of a group apart. There are as many ``ranges`` as
    shuffle partitions if none are given.
    """
    spark = df.sparkSession
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *by, *order).withColumn(RANGE, F.spark_partition_id())
    W.write_table(placed.limit(0), f"{path}/columns", None)
    W.write_table(placed, f"{path}/rows", RANGE)
    counts = _rows(spark, path).groupBy(*by, RANGE).agg(F.count("*").alias("records"))
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    W.write_table(counts.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0))), f"{path}/ranges", None)


def _rows(spark: SparkSession, path: str) -> DataFrame:
    # a table without rows has no file that tells its columns
    return spark.read.schema(W.read_table(spark, f"{path}/columns").schema).parquet(f"{path}/rows")


def page_ranges(spark: SparkSession, path: str, per_page: int, page: int) -> DataFrame:
    """The ranges that hold rows of this page, for each group that has it."""
    first, last = (page - 1) * per_page + 1, page * per_page
    return W.read_table(spark, f"{path}/ranges").where((F.col("before") < last) & (F.col("before") + F.col("records") >= first))


def indexed_page(spark: SparkSession, path: str, by: Sequence[str], order: Sequence[Column], per_page: int, page: int = 1, rank: str = "rank") -> DataFrame:
    """The rows ranked ``(page-1)*per_page+1 .. page*per_page`` within each group,
    as :func:`tidewatch.operators.ranking.ranked_page` gives them."""
    found = page_ranges(spark, path, per_page, page)
    wanted = [r[0] for r in found.select(RANGE).distinct().collect()]  # at most the number of ranges
    rows = _rows(spark, path).where(F.col(RANGE).isin(wanted))
    same = [rows[c].eqNullSafe(found[c]) for c in by] + [rows[RANGE] == found[RANGE]]
    held = rows.join(found, same).select(rows["*"], found["before"].alias("_before"))
    place = F.row_number().over(Window.partitionBy(*by, RANGE).orderBy(*order))
    ranked = held.withColumn(rank, (F.col("_before") + place).cast("int"))
    return ranked.where(F.col(rank).between((page - 1) * per_page + 1, page * per_page)).drop(RANGE, "_before")
