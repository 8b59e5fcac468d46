"""Pages read through the rank index equal those of a full sort."""

import os
import shutil

from pyspark.sql import functions as F

import oracle
from tidewatch.operators.rank_index import RANGE, build_rank_index, indexed_page, page_ranges
from tidewatch.operators.ranking import ranked_page


def order():
    return [F.desc_nulls_last("score"), F.asc("id")]


def test_pages_equal_a_full_sort(spark, scratch):
    # one group holds most rows; scores tie and are missing, and a group has no name
    group = F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 == 7, "small")
    rows = spark.range(3000).select("id", group.alias("name"), F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 50).alias("score"))
    build_rank_index(rows, scratch + "/index", ["name"], order(), ranges=12)
    for per_page, page in ((10, 1), (50, 7), (50, 42), (700, 2), (50, 43), (1, 2100)):
        got = indexed_page(spark, scratch + "/index", ["name"], order(), per_page, page)
        expected = ranked_page(rows, ["name"], order(), per_page, page)
        assert got.columns == expected.columns
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(expected)


def test_a_page_needs_only_its_own_ranges(spark, scratch):
    rows = spark.range(2000).select("id", F.lit("hot").alias("name"), F.col("id").alias("score"))
    build_rank_index(rows, scratch + "/index", ["name"], order(), ranges=10)
    wanted = [r[0] for r in page_ranges(spark, scratch + "/index", 20, 70).select(RANGE).collect()]
    assert len(wanted) <= 2
    os.makedirs(scratch + "/part/rows")
    for name in ("ranges", "columns"):
        shutil.copytree(f"{scratch}/index/{name}", f"{scratch}/part/{name}")
    for n in wanted:
        shutil.copytree(f"{scratch}/index/rows/{RANGE}={n}", f"{scratch}/part/rows/{RANGE}={n}")
    got = indexed_page(spark, scratch + "/part", ["name"], order(), 20, 70)
    assert sorted((r["rank"], r.id) for r in got.collect()) == [(rank, 2000 - rank) for rank in range(1381, 1401)]


def test_empty_table(spark, scratch):
    build_rank_index(spark.range(0).select("id", F.lit("a").alias("name"), F.lit(1).alias("score")), scratch + "/index", ["name"], order())
    assert indexed_page(spark, scratch + "/index", ["name"], order(), 5).count() == 0
