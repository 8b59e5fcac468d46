"""Top-k lists, paged rankings per group and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import shared_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so only the winners travel; numbering the
    k survivors needs no further shuffle of the input.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def ranked_page(df: DataFrame, by: Sequence[str], order: Sequence[Column], per_page: int, page: int = 1,
                rank: str = "rank") -> DataFrame:
    """Rows ranked ``(page-1)*per_page+1 .. page*per_page`` within each group.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each map task sends at most ``page*per_page`` rows per group:
    a hot group does not land whole in one task.
    """
    first = (page - 1) * per_page + 1
    last = page * per_page
    if not by:
        # Ungrouped: a top-k of the last rank, numbered, then the page.
        best = top_k(df, order, last, rank)
        return best.where(F.col(rank) >= first)
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= last).where(F.col(rank) >= first)


def global_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` without gathering rows in one task.

    The rows are range-partitioned, sorted within partitions and checkpointed to
    the session's checkpoint folder (so the sort runs once and survives lost
    executors); each partition counts its rows, a running sum over the
    partition counts (one row per partition) gives each partition's offset, and
    a row's position is its offset plus its place within the partition.
    ``order`` must be a total order (break ties by key).
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = (
        sorted_rows.withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int"))
        .drop("_part", "_local", "_off")
    )
