"""Upserting landed records into the dated snapshot tables.

A snapshot table holds one row per ``(id, run_date)``. Loading a batch keeps
each key's *fixed* columns from the first record that created it (or from the
stored row) and takes its *updated* columns from the latest record, NULLs
included.

"First" and "latest" follow the landing order ``(fetched_at, page_id,
record_index)``, not arrival order. Each stored row therefore carries the order
of the records that supplied its fixed and updated columns (``_first_order``,
``_last_order``; NULL for rows that predate any load). Merging then only
compares orders, which makes it associative, commutative and idempotent: pages
may land late, be replayed, or be split over any number of runs or streaming
micro-batches, and the table ends up the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources import warehouse as W

ORDER = ("fetched_at", "page_id", "record_index")
FIRST = "_first_order"
LAST = "_last_order"
PARTITION = "run_date"


@dataclass(frozen=True)
class SnapshotSpec:
    name: str
    columns: tuple[str, ...]
    fixed: tuple[str, ...]
    # True when a key first created by a batch takes every column from the
    # batch's last record (repositories), False when fixed columns come from the
    # first record (posts, coins).
    fixed_from_last: bool = False
    keys: tuple[str, ...] = ("id", "run_date")

    @property
    def updated(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys and c not in self.fixed)


POSTS = SnapshotSpec(
    "post_snapshots",
    ("id", "run_date", "title", "selftext", "score", "num_comments", "created_utc", "subreddit", "author", "url",
     "extracted_at", "sentiment_score", "ai_related"),
    fixed=("title", "selftext", "created_utc", "subreddit", "author", "url", "extracted_at"),
)

REPOS = SnapshotSpec(
    "repo_snapshots",
    ("id", "run_date", "name", "full_name", "description", "stars", "forks", "watchers", "language", "created_at",
     "updated_at", "size_kb", "open_issues", "extracted_at", "ai_related", "topics"),
    fixed=("name", "full_name", "description", "language", "created_at", "extracted_at"),
    fixed_from_last=True,
)

COINS = SnapshotSpec(
    "coin_snapshots",
    ("id", "run_date", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "volume_24h",
     "price_change_24h", "price_change_7d", "last_updated", "extracted_at", "ai_related"),
    fixed=("symbol", "name", "extracted_at"),
)

_ORDER_TYPE = "struct<fetched_at:timestamp_ntz,page_id:bigint,record_index:int>"


def order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def stored_form(df: DataFrame, spec: SnapshotSpec, *more: str) -> DataFrame:
    """Existing snapshot rows in table form: lineage unknown (NULL). ``more`` names
    further columns to keep."""
    return df.select(*spec.columns, *more, F.lit(None).cast(_ORDER_TYPE).alias(FIRST),
                     F.lit(None).cast(_ORDER_TYPE).alias(LAST))


def initialize(spark: SparkSession, df: DataFrame, path: str, spec: SnapshotSpec) -> None:
    """Create a snapshot table from existing rows, partitioned by run date."""
    W.write_table(stored_form(df, spec), path, PARTITION)


def reduce_batch(batch: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """One row per key: the fixed columns of the first (or last) record and the
    updated columns of the last, each with its record order. ``min_by`` and
    ``max_by`` aggregate partially before the shuffle, so a key repeated on many
    pages costs one row per map task."""
    o = order_struct()
    fixed_pick = F.max_by if spec.fixed_from_last else F.min_by
    return batch.groupBy(*spec.keys).agg(
        fixed_pick(F.struct(*[F.col(c) for c in spec.fixed], o.alias("_o")), o).alias("_bf"),
        F.max_by(F.struct(*[F.col(c) for c in spec.updated], o.alias("_o")), o).alias("_bu"),
    )


def merge(stored: DataFrame | None, reduced: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Stored rows of the touched dates merged with a reduced batch (table form)."""
    if stored is None:
        return reduced.select(
            *spec.keys,
            *[F.col(f"_bf.{c}").alias(c) for c in spec.fixed],
            *[F.col(f"_bu.{c}").alias(c) for c in spec.updated],
            F.col("_bf._o").alias(FIRST), F.col("_bu._o").alias(LAST),
        ).select(*spec.columns, FIRST, LAST)
    s = stored.withColumn("_here", F.lit(True)).alias("s")
    b = reduced.withColumn("_here", F.lit(True)).alias("b")
    cond = None
    for k in spec.keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    joined = s.join(b, cond, "full_outer")
    in_s, in_b = F.col("s._here").isNotNull(), F.col("b._here").isNotNull()  # an id may be NULL
    bf_o, bu_o = F.col("b._bf._o"), F.col("b._bu._o")
    s_first, s_last = F.col(f"s.{FIRST}"), F.col(f"s.{LAST}")
    newer_first = (bf_o > s_first) if spec.fixed_from_last else (bf_o < s_first)
    take_fixed = in_b & (~in_s | (s_first.isNotNull() & newer_first))
    take_updated = in_b & (~in_s | s_last.isNull() | (bu_o > s_last))
    cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"b.{k}")).alias(k) for k in spec.keys]
    cols += [F.when(take_fixed, F.col(f"b._bf.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in spec.fixed]
    cols += [F.when(take_updated, F.col(f"b._bu.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in spec.updated]
    cols += [F.when(take_fixed, bf_o).otherwise(s_first).alias(FIRST),
             F.when(take_updated, bu_o).otherwise(s_last).alias(LAST)]
    return joined.select(*cols).select(*spec.columns, FIRST, LAST)


def upsert(spark: SparkSession, path: str, batch: DataFrame, spec: SnapshotSpec) -> None:
    """Merge a batch of records (all ``spec.columns`` plus the order columns) into
    the table at ``path``, replacing only the run dates the batch touches."""
    W.repair(spark, path, PARTITION)
    reduced = reduce_batch(batch, spec).persist()
    try:
        if reduced.isEmpty():
            return
        stored = None
        if W.table_exists(spark, path):
            stored = W.touched_rows(W.read_table(spark, path), reduced, PARTITION)
        W.replace_partitions(spark, merge(stored, reduced, spec), path, PARTITION)
    finally:
        reduced.unpersist()


def read_snapshots(spark: SparkSession, path: str, spec: SnapshotSpec) -> DataFrame:
    return W.read_table(spark, path).select(*spec.columns)
