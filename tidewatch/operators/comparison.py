"""Comparisons between neighbours: one daily snapshot and the next, and adjacent
pages of one crawl of the coin market."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.digests import row_hash
from tidewatch.sources import pages as P

CRAWL_FORMAT = replace(P.COIN_FORMAT, page_cols=("crawl_id", "page"))


def compare_snapshots(df: DataFrame, name: str, max_difference: float = 75.0) -> DataFrame:
    """Per run date but the first: records added, removed and changed by id since
    the run date before it, with a WARNING when the count moves by more than
    ``max_difference`` percent. Copies of a row count once.

    A row is reduced to a digest of its content before the one shuffle that brings
    its two days together.
    """
    content = [c for c in df.columns if c not in ("id", "run_date", "extracted_at")]
    digest = F.struct(*(row_hash(df.schema, content, seed).alias(f"h{seed}") for seed in (0, 1)))
    rows = df.select("run_date", F.col("id").cast("string").alias("id"), digest.alias("content"))
    # one row per day, so the unpartitioned window stays small
    days = df.select("run_date").distinct()
    days = days.select("run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("previous_date"))
    days = days.where(F.col("previous_date").isNotNull())
    now = rows.join(days, "run_date").select("run_date", "previous_date", "id", F.col("content").alias("now"))
    before = rows.withColumnRenamed("run_date", "previous_date").join(days, "previous_date").select(
        "run_date", "previous_date", "id", F.col("content").alias("before"))
    keys = now.unionByName(before, allowMissingColumns=True).groupBy("run_date", "previous_date", "id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    counts = keys.groupBy("run_date", "previous_date").agg(
        F.count("now").alias("records"),
        F.count("before").alias("previous_records"),
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("now").isNull()).alias("removed"),
        F.count_if(F.col("now") != F.col("before")).alias("changed"),
    )
    difference = 100.0 * F.abs(F.col("records") - F.col("previous_records")) / F.col("previous_records")
    return counts.select(
        F.lit(name).alias("table_name"), "run_date", "previous_date", "records", "previous_records", "added", "removed", "changed",
        difference.alias("difference_percentage"),
        F.when(difference > max_difference, F.lit("WARNING")).otherwise(F.lit("PASS")).alias("status"))


def rank_drift(crawls: DataFrame) -> DataFrame:
    """Coins that a crawl lists on two adjacent pages, with their rank on either.

    Of a page fetched twice in a crawl the later one counts, and of a coin listed
    twice on a page the first record.
    """
    checked = P.check_pages(P.distinct_pages(crawls), CRAWL_FORMAT)
    last = checked.where("page_reason is null").groupBy("crawl_id", "page").agg(F.max("page_id").alias("page_id"))
    records, _ = P.parse_checked(checked.join(last.select("page_id"), "page_id", "left_semi"), CRAWL_FORMAT)
    listed = records.where("id is not null").groupBy("crawl_id", "page", "id").agg(
        F.min_by(F.struct("market_cap_rank"), "record_index")["market_cap_rank"].alias("rank"))
    following = listed.select("crawl_id", (F.col("page") - 1).alias("page"), "id", F.col("rank").alias("next_rank"))
    drift = F.col("next_rank").cast("long") - F.col("rank")
    return listed.join(following, ["crawl_id", "page", "id"]).select("crawl_id", "page", "id", "rank", "next_rank", drift.alias("drift"))
