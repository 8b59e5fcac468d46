"""Daily sketches: small mergeable summaries of a day's values or authors.

A day is read once. Questions about any longer period are answered from the stored
sketches of its days, so adding a day never rereads the records of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.sources import warehouse as W

#: Size of a quantile sketch. A share read from one is off by under 0.004 in 99 of 100 cases.
QUANTILE_SIZE = 1000
#: Both distributions are compared at so many of their own quantiles.
POINTS = 400
#: Size of a distinct-count sketch, as a power of two: a standard error of 0.8 %.
COUNT_BITS = 14


def value_sketches(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows (measure, run_date, records, sketch): the number of non-null values of a
    day and a sketch of their distribution. One pass over the table."""
    sums = [F.struct(
        F.lit(m).alias("measure"), F.count(m).alias("records"), F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(QUANTILE_SIZE)).alias("sketch"))
        for m in measures]
    days = df.where("run_date is not null").groupBy("run_date").agg(F.array(*sums).alias("found"))
    return days.select("run_date", F.inline("found")).where("records > 0").select("measure", "run_date", "records", "sketch")


def _greatest_gaps(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows (keys, drift): the greatest difference between the shares that the
    sketches ``one`` and ``other`` give for values up to any number.

    Each distribution stands as ``POINTS`` values at equal steps of its share, so
    counting those up to a value gives the share, rounded down to a step.
    """
    ranks = F.array(*(F.lit(i / POINTS) for i in range(1, POINTS + 1)))
    steps = None
    for sketch, weight in (("one", 1), ("other", -1)):
        values = pairs.select(*keys, F.explode(F.kll_sketch_get_quantile_double(sketch, ranks)).alias("value"), F.lit(weight).alias("weight"))
        steps = values if steps is None else steps.unionByName(values)
    up_to = Window.partitionBy(*keys).orderBy("value")  # equal values count together
    gaps = steps.select(*keys, F.abs(F.sum("weight").over(up_to)).alias("gap"))
    return gaps.groupBy(*keys).agg((F.max("gap") / POINTS).alias("drift"))


def value_drift(sketches: DataFrame, days: int = 30, limit: float = 0.1) -> DataFrame:
    """Each day's distribution against that of the ``days`` before it.

    ``drift`` is the greatest difference between the shares of values up to any
    number, from 0 (alike) to 1 (no overlap), NULL without earlier values; the
    status is WARNING above ``limit``.
    """
    keys = [c for c in sketches.columns if c not in ("run_date", "records", "sketch")]
    following = sketches.select(*keys, F.explode(F.sequence(F.date_add("run_date", 1), F.date_add("run_date", days))).alias("run_date"), "records", "sketch")
    wanted = following.join(sketches.select(*keys, "run_date"), [*keys, "run_date"], "left_semi")
    before = wanted.groupBy(*keys, "run_date").agg(F.sum("records").alias("previous_records"), F.kll_merge_agg_double("sketch").alias("other"))
    compared = W.stored(sketches.withColumnRenamed("sketch", "one").join(before, [*keys, "run_date"], "left"), "compared-days")
    gaps = _greatest_gaps(compared.where("other is not null"), [*keys, "run_date"])
    found = compared.join(gaps, [*keys, "run_date"], "left")
    status = F.when(F.col("drift") > limit, F.lit("WARNING")).otherwise(F.lit("PASS"))
    return found.select(*keys, "run_date", "records", F.coalesce("previous_records", F.lit(0)).cast("long").alias("previous_records"), "drift", status.alias("status"))


def author_sketches(posts: DataFrame, flag: str = "ai_related") -> DataFrame:
    """Rows (scope, community, run_date, sketch) of the authors with a flagged post:
    one per day for the whole site, and one per day and community that has any."""
    active = F.when(F.coalesce(F.col(flag), F.lit(False)) & (F.col("author") != "[deleted]"), F.col("author"))
    named = posts.select("run_date", "subreddit", active.alias("author"))
    sketch = F.hll_sketch_agg("author", COUNT_BITS).alias("sketch")
    site = named.groupBy("run_date").agg(sketch).select(F.lit("site").alias("scope"), F.lit("").alias("community"), "run_date", "sketch")
    each = named.where("author is not null and subreddit is not null").groupBy(F.col("subreddit").alias("community"), "run_date").agg(sketch)
    return site.unionByName(each.select(F.lit("community").alias("scope"), "community", "run_date", "sketch"))


def active_authors(sketches: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Distinct authors in the periods of so many calendar days that end with each
    stored day. An author counts once, however many days they are active on."""
    dates = sketches.where("scope = 'site'").select("run_date").distinct()
    spans = F.explode(F.array(*(F.lit(int(n)) for n in periods))).alias("days")
    ends = F.explode(F.sequence("run_date", F.date_add("run_date", F.col("days") - 1)))
    dealt = sketches.select("*", spans).select("scope", "community", "days", "sketch", ends.alias("run_date")).join(dates, "run_date", "left_semi")
    merged = dealt.groupBy("scope", "community", "run_date", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("scope", "community", "run_date", "days", F.hll_sketch_estimate("sketch").cast("double").alias("active_authors"))


def add_new_days(spark: SparkSession, path: str, df: DataFrame, sketch) -> DataFrame:
    """The stored sketches under ``path`` after those of days not stored yet were
    added. ``sketch`` makes them from the rows of ``df``; Spark reads the new days
    only, where the table is partitioned by ``run_date`` or sorted by it."""
    if W.table_exists(spark, path):
        stored = [r[0] for r in W.read_table(spark, path).select("run_date").distinct().collect()]  # one row per day
        df = df.where(~F.col("run_date").isin(stored))
    W.append_rows(sketch(df), path)
    return W.read_table(spark, path)


def stacked(parts: dict[str, DataFrame], name: str = "table_name") -> DataFrame:
    """Several results as one, each marked with its name."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(part).alias(name), "*") for part, df in parts.items()])
