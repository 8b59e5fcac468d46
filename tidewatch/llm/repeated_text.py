"""Remove every passage that stands elsewhere too, found with suffix arrays.

A passage of ``LENGTH`` bytes repeats if the same bytes also start at any other
place of any text. One suffix array over a whole corpus fits no machine, so equal
strings are first brought together:

1. Each string of that length picks an anchor, the shorter string within it whose
   hash is smallest. Neighbouring strings mostly pick the same one; together they
   are a passage. Equal strings pick equal anchors, so only passages with a shared
   anchor can repeat, and equal passages repeat as a whole.
2. What is left are the edges of repeats, where passages with one anchor differ.
   They are cut by distance from the anchor into shards whose strings all share a
   long core. Shards with very many rows are cut again with longer cores, so no
   suffix array outgrows a task. Induced sorting gives the suffix array of each
   shard, and permuted common prefixes show the strings that repeat.

Matches never cross texts. Null and empty texts have nothing to remove. Rows that
share id and text repeat each other. Extra columns are kept by ``drop_repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewatch.llm.staging import saved, table
from tidewatch.llm.suffix_array import repeated_starts

LENGTH = 200
ANCHOR = 32
#: Strings whose distances from the anchor lie in one range of so many share a
#: shard. All of them hold the same core of ``LENGTH - STRIDE + 1`` bytes.
STRIDE = 32
#: Strings of a text are compared in stretches of so many at most.
_STRETCH = 1 << 20
#: Shards with more rows are cut again.
_CROWD = 1 << 12
#: Small shards are sorted together until their texts have so many bytes.
_TOGETHER = 1 << 14


def _rows(docs: DataFrame) -> DataFrame:
    """Rows (id, version, text). ``version`` tells apart texts that share an id."""
    version = F.xxhash64("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), version).alias("id"), version.alias("version"), "text")


def _powers(base: int) -> np.ndarray:
    steps = np.full(_STRETCH + LENGTH, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of each string of ``ANCHOR`` bytes, from running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _UP[: len(data)], out=sums[1:])
    h = sums[ANCHOR:] - sums[:-ANCHOR]
    h *= _DOWN[: len(h)]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours: every window is the end of one
    block of that width and the beginning of the next."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : len(values)]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: len(ahead)]
    return np.minimum(ahead, behind)


def passages(data: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, strings, place of the anchor, anchor's hash, passage's hash)"""
    for begin in range(0, len(data) - LENGTH + 1, _STRETCH):
        part = data[begin : begin + _STRETCH + LENGTH - 1]
        hashes = _anchor_hashes(np.frombuffer(part, np.uint8))
        # the place in the low bits makes the leftmost of equal hashes the smallest
        placed = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_least(placed, LENGTH - ANCHOR + 1)
        anchors = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(starts, append=len(anchors))
        found = zip(starts.tolist(), counts.tolist(), anchors[starts].tolist(), hashes[anchors[starts]].view(np.int64).tolist())
        for start, count, place, anchor in found:
            content = xxh3_64_intdigest(part[start : start + count + LENGTH - 1]) - (1 << 63)
            yield begin + start, count, begin + place, anchor, content


def find_passages(docs: DataFrame) -> DataFrame:
    """The passages of all texts, a row each."""
    names = ["start", "strings", "place", "anchor", "content"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                rows = [(k, *p) for k, t in enumerate(some.column("text")) for p in passages((t.as_py() or "").encode())]
                if rows:
                    of, *columns = zip(*rows)
                    owner = [some.column(c).take(pa.array(of)) for c in ("id", "version")]
                    yield pa.RecordBatch.from_arrays([*owner, *map(pa.array, columns, kinds)], ["id", "version", *names])

    return _rows(docs).mapInArrow(cut, "id long, version long, start long, strings int, place long, anchor long, content long")


def _shard_rows(edges: DataFrame) -> DataFrame:
    """Cut passages (id, version, text, parts) into rows (shard, id, version, start,
    head, tail): the bytes before and after the core that a shard has in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "id", "version", "start", "head", "tail"]
        for batch in batches:
            for i, v, text, parts in zip(*(batch.column(c) for c in ("id", "version", "text", "parts"))):
                data, rows = text.as_py().encode(), []
                for part in parts.as_py():
                    start, last, place = part["start"], part["start"] + part["strings"] - 1, part["place"]
                    for block in range((place - last) // STRIDE, (place - start) // STRIDE + 1):
                        near, far = place - block * STRIDE, place - block * STRIDE - STRIDE + 1
                        core = data[near : far + LENGTH]
                        low, high = max(far, start), min(near, last)
                        rows.append((xxh3_64_intdigest(core, block) - (1 << 63), low, data[low:near], data[far + LENGTH : high + LENGTH]))
                shards, starts, heads, tails = zip(*rows)
                owner = [pa.array([x.as_py()] * len(rows), pa.int64()) for x in (i, v)]
                yield pa.RecordBatch.from_arrays([pa.array(shards), *owner, pa.array(starts), pa.array(heads, pa.binary()), pa.array(tails, pa.binary())], names)

    return edges.mapInArrow(cut, "shard long, id long, version long, start long, head binary, tail binary")


def _cut_again(shards: DataFrame, width: int) -> DataFrame:
    """Cut rows so that the strings of a shard lie at ``width`` neighbouring
    distances from the anchor. All bytes that they then share name the new shard."""
    block = F.expr(f"explode(sequence(int(({STRIDE - 1} - length(tail)) div {width}), int(length(head) div {width})))")
    # a string with k bytes before the core has STRIDE - 1 - k bytes after it
    most = f"least(length(head), block * {width} + {width - 1})"
    fewest = f"greatest({STRIDE - 1} - length(tail), block * {width})"
    shared = f"substring(head, length(head) - block * {width} + 1, block * {width}), substring(tail, 1, {STRIDE} - (block + 1) * {width})"
    return shards.withColumn("block", block).selectExpr(
        f"xxhash64(shard, block, {shared}) shard",
        "id",
        "version",
        f"start + length(head) - {most} start",
        f"substring(head, length(head) - {most} + 1, {most}) head",
        f"substring(tail, 1, {STRIDE - 1} - {fewest}) tail",
    )


def _shared_shards(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of shards that have several, but no more than ``_CROWD``, and
    repeated stretches (id, version, start, strings) of those that had more.

    In a crowded shard, rows with equal bytes repeat as a whole. One of each goes
    on and is cut to half the width, at last to single strings.
    """
    text, width = ["shard", "head", "tail"], STRIDE
    few = whole = shards.where("false")
    while True:
        sizes = saved(shards.groupBy("shard").count().where("count > 1"), "shared-shards")
        crowds = sizes.where(F.col("count") > _CROWD).select("shard")
        if crowds.isEmpty():
            few = few.unionByName(shards.join(sizes, "shard", "left_semi"))
            break
        crowds = F.broadcast(crowds)
        few = few.unionByName(shards.join(crowds, "shard", "left_anti").join(sizes, "shard", "left_semi"))
        crowded = shards.join(crowds, "shard", "left_semi")
        texts = saved(crowded.groupBy(*text).agg(F.count("*").alias("times"), F.min(F.struct("id", "version", "start")).alias("one")), "crowded-texts")
        whole = whole.unionByName(crowded.join(texts.where("times > 1").select(text), text, "left_semi"))
        if width == 1:
            break
        width //= 2
        shards = saved(_cut_again(texts.select(*text, "one.*"), width), "narrower-shards")
    return few, whole.selectExpr("id", "version", "start", f"length(head) + length(tail) + {2 - STRIDE} strings")


def _repeats_in_shards(shards: DataFrame) -> DataFrame:
    """Repeated stretches (id, version, start, strings) within rows sorted by shard.

    The core stands in the suffix array as one symbol of its shard, so strings of
    ``LENGTH`` bytes become strings of ``STRIDE`` symbols. Shards share no symbol
    for a core and can be sorted together.
    """
    names, kinds = ["id", "version", "start", "strings"], [pa.int64(), pa.int64(), pa.int64(), pa.int32()]

    def solve(group: list[dict[tuple[bytes, bytes], list[tuple]]]) -> Iterator[pa.RecordBatch]:
        members = [(core, text, rows) for core, texts in enumerate(group) for text, rows in texts.items()]
        found = []
        starts_of = repeated_starts([[*head, 256 + core, *tail] for core, (head, tail), _ in members], STRIDE)
        for (_, (head, tail), rows), starts in zip(members, starts_of):
            if len(rows) > 1:
                starts = range(len(head) + len(tail) + 2 - STRIDE)
            for run in np.split(np.array(starts, np.int64), np.flatnonzero(np.diff(starts) > 1) + 1):
                found += [(i, v, start + int(run[0]), len(run)) for i, v, start in rows if len(run)]
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), kinds)), names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict[tuple[bytes, bytes], list[tuple]]] = []
        size, last = 0, None
        for batch in batches:
            for shard, i, v, start, *text in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != last:
                    if size > _TOGETHER:
                        yield from solve(group)
                        group, size = [], 0
                    group.append({})
                    last = shard
                size += 0 if tuple(text) in group[-1] else 2 * STRIDE
                group[-1].setdefault(tuple(text), []).append((i, v, start))
        if group:
            yield from solve(group)

    return shards.select("shard", "id", "version", "start", "head", "tail").mapInArrow(sort, "id long, version long, start long, strings int")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Rows (id, version, start, strings): at ``strings`` places from ``start`` on,
    a string begins that also begins elsewhere."""
    found = saved(find_passages(docs), "passages")
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("id", "version", "start", "strings", "place")).alias("one"))
    contents = saved(contents, "passage-contents")
    whole = found.join(saved(contents.where("times > 1").select("anchor", "content"), "equal-passages"), ["anchor", "content"], "left_semi")
    mixed = saved(contents.groupBy("anchor").count().where("count > 1").select("anchor"), "mixed-anchors")
    edges = contents.join(mixed, "anchor").select("one.*").groupBy("id", "version")
    edges = saved(edges.agg(F.collect_list(F.struct("start", "strings", "place")).alias("parts")), "edges")
    shards = saved(_shard_rows(_rows(docs).dropDuplicates(["id", "version"]).join(edges, ["id", "version"])), "shards")
    few, equal = _shared_shards(shards)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_shards = few.repartition(parts, "shard").sortWithinPartitions("shard")
    return whole.select("id", "version", "start", "strings").unionByName(equal).unionByName(_repeats_in_shards(sorted_shards))


def _covered(docs: DataFrame) -> DataFrame:
    """Rows (row, text, found): each whole row, with the stretches of its text."""
    found = repeated_stretches(docs).groupBy("id", "version").agg(F.collect_set(F.struct("start", "strings")).alias("found"))
    version = F.xxhash64("text")
    whole = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text")).alias("row")
    rows = docs.select(whole, "text", F.coalesce(F.col("doc_id").cast("long"), version).alias("id"), version.alias("version"))
    return rows.join(found, ["id", "version"], "left").select("row", "text", "found")


def cut_out(data: bytes, found: list[dict] | None) -> tuple[bytes, int]:
    """What is left without the strings that begin in the stretches, and how many
    separate runs of bytes went."""
    kept, at, runs = [], 0, 0
    for start, last in sorted((s["start"], s["start"] + s["strings"] - 1) for s in found or ()):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, last + LENGTH)
    return b"".join([*kept, data[at:]]), runs


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, and ``text`` without repeated passages. A
    character that loses some of its bytes goes as a whole."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, found: pa.Array) -> pa.Array:
        cut = (cut_out((t.as_py() or "").encode(), f.as_py())[0] for t, f in zip(texts, found))
        return pa.array([data.decode("utf-8", "ignore") for data in cut], pa.string())

    text = rest("text", "found")
    return _covered(docs).select(*((text if c == "text" else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many are in repeated passages, in how many runs,
    and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = (text.as_py() or "").encode()
                kept, runs = cut_out(data, found.as_py())
                rows.append((len(data), len(data) - len(kept), runs, sha256(kept).hexdigest()))
            columns = map(pa.array, zip(*rows)) if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    covered = _covered(docs).select(F.col("row.c0").cast("long").alias("doc_id"), "text", "found")
    return covered.mapInArrow(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
