"""Filter interaction audit: what each filter removes in every possible order.

Filters overlap, so what one of them seems to remove depends on those before it.
Each document is reduced to the set of filters that it fails, one bit a filter.
Documents that agree in part, set and labels share a cell, so the orders are
played through on a few counts and never on documents. A recursive query starts
from the empty order and extends it by every filter not used yet. It carries the
bits of the filters applied so far, and each level adds the figures of its step.

A null text counts as empty, a null part as the empty string. Rows that share an
id and a text aren't copies of each other. Rows without an id are counted, have
no labels and are never taken for copies. Extra columns are ignored. Without
documents there are no parts and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved, table

#: The filters by letter: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_ORDERS = """
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<step INT, letter STRING, kept BIGINT, removed BIGINT, redundant BIGINT,
    unique_fails BIGINT, good_lost BIGINT, toxic_lost BIGINT>>)
  FROM {parts}
  UNION ALL
  SELECT orders.part, concat(filter_order, letter), applied | bit, concat(steps, array(named_struct(
    'step', length(filter_order) + 1,
    'letter', letter,
    'kept', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = 0, c.documents, 0)),
    'removed', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.documents, 0)),
    'redundant', aggregate(cells, 0L, (n, c) -> n + if(c.failed & bit = bit AND c.failed & applied != 0, c.documents, 0)),
    'unique_fails', aggregate(cells, 0L, (n, c) -> n + if(c.failed = bit, c.documents, 0)),
    'good_lost', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.good, 0)),
    'toxic_lost', aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | bit) = bit, c.toxic, 0)))))
  FROM orders JOIN {parts} ON orders.part = {parts}.part
    LATERAL VIEW inline(filter(filters, f -> applied & f.bit = 0)) AS letter, bit
)
SELECT part, filter_order, inline(steps) FROM orders WHERE length(filter_order) = {length}
"""


def _bits(*fails: Column) -> Column:
    """The conditions as the bits of a number, the first one lowest."""
    bits = [F.when(fail, F.lit(1 << i)).otherwise(F.lit(0)) for i, fail in enumerate(fails)]
    found = bits[0]
    for bit in bits[1:]:
        found = found.bitwiseOR(bit)
    return found


def failed_filters(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, part, failed), one per document, with the bits of the
    filters that it fails: under 200 words; fewer than half of them distinct;
    over 3 % capitals; a symbol of #$%&*|; the text of a smaller doc_id."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    by_text = _bits(
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    )
    rows = saved(read.select("doc_id", "part", by_text.alias("failed"), F.unhex(F.sha2("text", 256)).alias("content")), "filter-bits")
    # joined by text and id, so a text that many documents share spreads over all tasks
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["content", "doc_id"], "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, F.lit(16)).otherwise(F.lit(0))).alias("failed")
    )


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The figures of each step of each order of ``filters``, in every part.

    ``cells`` has rows (part, failed, documents, good, toxic); bit i of ``failed``
    stands for letter i of ``filters``. A filter's ``shapley`` is what it removes,
    summed over all orders.
    """
    spark = cells.sparkSession
    letters = F.array(*(F.struct(F.lit(letter).alias("letter"), F.lit(1 << i).alias("bit")) for i, letter in enumerate(filters)))
    grouped = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    parts = saved(grouped.withColumn("filters", letters), "filter-cells")
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, -1)  # the rows are bounded by the parts and the orders of the filters
    try:
        steps = saved(spark.sql(_ORDERS, parts=parts, length=len(filters)), "filter-orders")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    shares = steps.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "letter"]).drop("letter")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the five filters over the folder's documents, by language."""
    marks = [F.max(F.when(F.col(c) == 1, 1).otherwise(0)).cast("long").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(*marks)
    failed = failed_filters(table(spark, folder, "documents")).join(labels, "doc_id", "left")
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    return audit_orders(failed.groupBy("part", "failed").agg(F.count("*").alias("documents"), *sums))
