"""Conversation prefix trie: what conversations share when they begin alike.

Every beginning of a conversation, its first turns, is a node, and conversations
that begin alike pass through the same nodes. A node is known by a 128-bit
digest of its turns, so the distinct digests are the trie. Each node's own
figures go to the conversation with the smallest id in it. Spark deals whole
conversations out to tasks, and a task works through them in shards of bounded
size: every digest gets a slot of a minimal perfect hash, figures are scattered
into flat arrays by slot, and each depth is added to its parents' slots, deepest
first. The sums of all shards make up the subtrees.

A shard may end within a conversation: what its upper turns have to receive is
carried on. So neither long conversations nor beginnings that very many
conversations share have to fit into memory.

Turns follow by number, nulls first, and turns with equal numbers by role, then
in an order fixed by their texts. Null roles and texts count as empty. Turns
without a conversation id belong to no conversation and are left out; repeated
rows are repeated turns. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved

#: So many turns make up a shard.
SHARD_TURNS = 1 << 18
_KEY, _ABOVE = ["high", "low"], ["high_above", "low_above"]


class SlotTable:
    """A minimal perfect hash: distinct 128-bit keys get the slots 0 to n - 1.

    On each level, keys are placed by another hash, and a place goes to one of
    its keys. Keys are compared there, so equal ones share the slot, and the
    others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.slots = np.zeros(len(keys), np.int64)
        owners: list[np.ndarray] = []
        left, taken = np.arange(len(keys)), 0
        while len(left):
            slot_at = np.full(2 * len(left) + 1, -1)
            place = self._place(keys[left], len(self.levels), len(slot_at))
            slot_at[place] = left
            used = np.flatnonzero(slot_at >= 0)
            owner = slot_at[place]
            same = (keys[owner] == keys[left]).all(axis=1)
            owners.append(slot_at[used])
            slot_at[used] = taken + np.arange(len(used))
            self.slots[left[same]] = slot_at[place[same]]
            self.levels.append(slot_at)
            left, taken = left[~same], taken + len(used)
        self.keys = keys[np.concatenate(owners)] if owners else keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        parts = keys.view(np.uint64)
        return ((parts[:, 0] + np.uint64(level) * parts[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table doesn't hold."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, slot_at in enumerate(self.levels):
            slot = slot_at[self._place(keys[left], level, len(slot_at))]
            hit = (slot >= 0) & (self.keys[slot] == keys[left]).all(axis=1)
            found[left[hit]] = slot[hit]
            left = left[~hit]
        return found


def subtree_sums(nodes: np.ndarray, above: np.ndarray, depth: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct nodes of a shard, the figures summed over each one's subtree,
    and what belongs to a parent outside of the shard."""
    table = SlotTable(nodes)
    sums = np.zeros((len(table.keys), figures.shape[1]), np.int64)
    np.add.at(sums, table.slots, figures)
    parent, level = np.full(len(sums), -1), np.zeros(len(sums), np.int64)
    parent[table.slots], level[table.slots] = table.find(above), depth
    parent[level == 0] = -1
    order = np.argsort(-level, kind="stable")
    for same_depth in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        inside = same_depth[parent[same_depth] >= 0]
        np.add.at(sums, parent[inside], sums[inside])
    return table.keys, sums, sums[(parent < 0) & (level > 0)].sum(axis=0)


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (high, low, n_leaves, saved_tokens) for the nodes of each shard. The
    turns come conversation by conversation, the last turn first."""
    names = [*_KEY, "n_leaves", "saved_tokens"]
    carried = np.zeros(2, np.int64)

    def shard(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        nonlocal carried
        rows = pa.Table.from_batches(waiting)
        pair = lambda columns: np.stack([rows[c].to_numpy() for c in columns], axis=1)
        figures = pair(names[2:])
        figures[0] += carried
        keys, sums, carried = subtree_sums(pair(_KEY), pair(_ABOVE), rows["depth"].to_numpy(), figures)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*keys.T.copy(), *sums.T.copy())], names)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SHARD_TURNS:
            yield shard(waiting)
            waiting = []
    if waiting:
        yield shard(waiting)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (high, low, ends_sha256) from rows sorted by node and conversation."""
    node, digest = None, sha256()
    done = lambda: pa.RecordBatch.from_pydict({"high": [node[0]], "low": [node[1]], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for high, low, conv_id in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if node == (high, low):
                digest.update(b",%d" % conv_id)
                continue
            if node:
                yield done()
            node, digest = (high, low), sha256(b"%d" % conv_id)
    if node:
        yield done()


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth: the digests of its first turns and of
    one turn less, the size of the last one, and whether it ends the conversation."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    read = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.octet_length(text).alias("bytes"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "one", "two")
    placed = read.withColumns({"depth": F.row_number().over(in_order), "is_end": F.lead("one").over(in_order).isNull()})
    # the place is part of each turn's hash, so their exclusive or tells orders apart
    turn = placed.withColumns({"high_turn": F.xxhash64("depth", "one", "two"), "low_turn": F.xxhash64("two", "depth", "one")})
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = turn.withColumns({k: F.bit_xor(f"{k}_turn").over(so_far) for k in _KEY})
    above = [F.col(k).bitwiseXOR(F.col(f"{k}_turn")).alias(f"{k}_above") for k in _KEY]
    paths = saved(chained.select("conv_id", "depth", *_KEY, *above, "bytes", "is_end"), "beginnings")
    started = paths.where("depth = 1").select("conv_id", F.lit(False).alias("is_end"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True).alias("is_end"))
        started = started.unionByName(listed).groupBy("conv_id").agg(F.min("is_end").alias("is_end"))
    zero = F.lit(0).cast("long")
    root = started.select("conv_id", F.lit(0).alias("depth"), *(zero.alias(k) for k in _KEY + _ABOVE), F.lit(0).alias("bytes"), "is_end")
    return paths.unionByName(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, from the root without any turn at depth 0.

    ``turns`` has columns conv_id, turn, role and text; ``conversations`` may list
    further conv_ids, whose conversations have no turns. A node is named by its
    depth and the smallest ``conv_id`` that begins with it. ``n_convs`` counts
    those conversations, ``n_children`` the nodes one turn deeper, and
    ``n_leaves`` the nodes below it, or itself, without children.
    ``saved_tokens`` says how many bytes of text needn't be read again if each
    node of the subtree is read once for all its conversations. ``ends_sha256``
    is a digest of the conversations that end here: their ids by size, joined by
    commas.
    """
    members = beginnings(turns, conversations)
    nodes = saved(
        members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("is_end").alias("is_leaf"),
            *(F.first(c).alias(c) for c in ("depth", "bytes", *_ABOVE)),
        ),
        "trie-nodes",
    )
    own = [F.col("is_leaf").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")]
    place = ["conv_id", "depth", *_KEY, *_ABOVE]
    none = [F.lit(0).cast("long").alias(c) for c in ("n_leaves", "saved_tokens")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = members.select(*place, *none).unionByName(nodes.select(*place, *own)).repartition(parts, "conv_id")
    paths = paths.groupBy(*place).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    shards = paths.sortWithinPartitions("conv_id", F.desc("depth")).mapInArrow(_sum_shards, "high long, low long, n_leaves long, saved_tokens long")
    children = nodes.where("depth > 0").select(*(F.col(a).alias(k) for k, a in zip(_KEY, _ABOVE)), *none, F.lit(1).cast("long").alias("n_children"))
    sums = shards.withColumn("n_children", F.lit(0).cast("long")).unionByName(children).groupBy(*_KEY)
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = members.where("is_end").select(*_KEY, "conv_id").repartition(parts, *_KEY).sortWithinPartitions(*_KEY, "conv_id")
    ends = ends.mapInArrow(_hash_ends, "high long, low long, ends_sha256 string")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(F.col(k).alias(a) for k, a in zip(_KEY, _ABOVE)))
    found = nodes.join(sums, _KEY).join(ends, _KEY, "left").join(parents, ["depth", *_ABOVE], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
