"""Comparing two large tables by key, reading closely only where they differ.

Each table is summed up in a tree of checksums: one per period (a key column of
few values, such as the date), below it one per range of hashed keys, and so on
with ever smaller ranges. Two trees are compared from the top, and only ranges
that differ are opened. The rows of the smallest differing ranges are then
compared key by key. A tree is a small table that can be stored with a backup,
so that a later comparison needn't read the backup's rows at all where they agree.

Checksums are sums of row hashes. Sums don't depend on the order of rows and
count repeated rows. A key that several rows have agrees if both sides hold the
same rows equally often. NULL is a value of its own, in keys too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.digests import row_hash
from tidewatch.sources import warehouse as W

#: Each range is cut into so many smaller ones, as a power of two.
FAN_BITS = 6
MISSING, EXTRA, CHANGED = "missing", "extra", "changed"
_SUMS = ["records", "high", "low"]


@dataclass(frozen=True)
class Ranges:
    """How rows are dealt to ranges. Both tables must use the same.

    ``keys`` identify a record; ``period`` is one of them, or None if no key
    column has few values. ``levels`` is the depth of the tree below a period.
    """

    keys: tuple[str, ...]
    period: str | None = None
    levels: int = 2

    def place(self, df: DataFrame) -> list[Column]:
        """The columns ``period`` and ``range`` of the smallest range of a row."""
        bits = FAN_BITS * self.levels
        hashed = F.shiftrightunsigned(row_hash(df.schema, list(self.keys)), 64 - bits) if bits else F.lit(0).cast("long")
        period = F.col(self.period).cast("string") if self.period else F.lit(None).cast("string")
        return [period.alias("_period"), hashed.alias("_range")]


def _hashes(df: DataFrame) -> list[Column]:
    """A row's hash in two halves, whose sums stay exact for any number of rows."""
    content = row_hash(df.schema, sorted(df.columns), seed=1)
    return [F.shiftrightunsigned(content, 32).alias("high"), content.bitwiseAND((1 << 32) - 1).alias("low")]


def checksum_tree(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Rows (level, _period, _range, records, high, low), level 0 for whole periods.

    One pass over the table; each level is summed from the one below it.
    """
    rows = df.select(*ranges.place(df), F.lit(1).cast("long").alias("records"), *_hashes(df))
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in _SUMS]
    leaves = W.stored(rows.groupBy("_period", "_range").agg(*(F.sum(c).alias(c) for c in _SUMS)), "checksums")
    tree = None
    for level in range(ranges.levels, -1, -1):
        at_level = leaves.withColumn("_range", F.shiftright("_range", FAN_BITS * (ranges.levels - level)))
        at_level = at_level.groupBy("_period", "_range").agg(*sums).withColumn("level", F.lit(level))
        tree = at_level if tree is None else tree.unionByName(at_level)
    return tree.select("level", "_period", "_range", *_SUMS)


def differing_ranges(one: DataFrame, other: DataFrame, ranges: Ranges) -> DataFrame:
    """The smallest ranges (_period, _range) on which two trees differ. Each level
    looks only at ranges whose parent differs."""
    found = None
    for level in range(ranges.levels + 1):
        sides = one.where(F.col("level") == level).withColumn("side", F.lit(1)).unionByName(
            other.where(F.col("level") == level).withColumn("side", F.lit(-1)))
        if found is not None:
            parent = F.struct("_period", F.shiftright("_range", FAN_BITS))
            opened = found.select(F.struct("_period", "_range").alias("opened"))
            sides = sides.join(opened, parent.eqNullSafe(F.col("opened")), "left_semi")
        balance = sides.groupBy("_period", "_range").agg(*(F.sum(F.col(c) * F.col("side")).alias(c) for c in _SUMS))
        found = W.stored(balance.where("records != 0 or high != 0 or low != 0").select("_period", "_range"), "differing-ranges")
        if found.isEmpty():
            break
    return found


def rows_within(df: DataFrame, found: DataFrame, ranges: Ranges) -> DataFrame:
    """The rows of ``df`` in the given ranges. Periods without differences aren't
    read where the table's layout lets Spark skip them."""
    if ranges.period:
        # one row per period, and only the ends travel
        kind = df.schema[ranges.period].dataType
        period = F.col("_period").cast(kind)
        low, high, without = found.agg(F.min(period), F.max(period), F.count_if(F.col("_period").isNull())).first()
        inside = F.col(ranges.period).between(F.lit(low), F.lit(high))
        df = df.where(inside | F.col(ranges.period).isNull() if without else inside)
    placed = df.select("*", *ranges.place(df))
    wanted = found.select(F.struct("_period", "_range").alias("wanted"))
    return placed.join(wanted, F.struct("_period", "_range").eqNullSafe(F.col("wanted")), "left_semi").drop("_period", "_range")


def reconcile(original: DataFrame, other: DataFrame, ranges: Ranges, original_tree: DataFrame | None = None,
              other_tree: DataFrame | None = None) -> DataFrame:
    """One row per key on which two tables differ: the key columns and
    ``difference``, 'missing' (only the original has the key), 'extra' (only the
    other) or 'changed'.

    The tables have the same columns, in any order. Trees that were stored
    earlier save the pass over a table that sums it up.
    """
    other = other.select(*original.columns)
    if original_tree is None:
        original_tree = W.stored(checksum_tree(original, ranges), "checksum-tree")
    if other_tree is None:
        other_tree = W.stored(checksum_tree(other, ranges), "checksum-tree")
    found = differing_ranges(original_tree, other_tree, ranges)
    sides = None
    for side, df in ((1, original), (-1, other)):
        rows = rows_within(df, found, ranges)
        rows = rows.select(*ranges.keys, F.lit(side).alias("_side"), *(h.alias(f"_{n}") for h, n in zip(_hashes(rows), ("high", "low"))))
        sides = rows if sides is None else sides.unionByName(rows)
    # summed per key, so a key that very many rows have needs no join
    keys = sides.groupBy(*ranges.keys).agg(
        F.count_if(F.col("_side") > 0).alias("_before"), F.count_if(F.col("_side") < 0).alias("_after"),
        *(F.sum((F.col(c) * F.col("_side")).cast("decimal(38,0)")).alias(c) for c in ("_high", "_low")),
    )
    difference = (
        F.when(F.col("_after") == 0, F.lit(MISSING)).when(F.col("_before") == 0, F.lit(EXTRA))
        .when((F.col("_before") != F.col("_after")) | (F.col("_high") != 0) | (F.col("_low") != 0), F.lit(CHANGED))
    )
    return keys.select(*ranges.keys, difference.alias("difference")).where("difference is not null")
