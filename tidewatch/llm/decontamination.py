"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared if they share a run of five words.
Then the longest runs that they have in common are marked, longest first, so
that no word is used twice. An item counts as leaked if the marked runs cover
enough of its words, in whatever order the document has them.

The benchmark is taken in blocks of bounded size, and each block is held against
all documents without moving them. Items under five words, null items and null
or empty documents match nothing. Repeated rows give repeated results. Extra
columns are kept by ``drop_leaks`` and otherwise ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewatch.llm.staging import table
from tidewatch.llm.words import plain_words

LEAST_RUN = 5
LEAST_COVERAGE = 0.8
#: Characters of benchmark text that are compared in one pass over the documents.
BLOCK_CHARS = 4_000_000

_FIRST_LENGTH = 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Running:
    """Word numbers with Karp-Rabin hashes of all their windows of any length."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((ids + 2).astype(np.uint64) * _powers(_BASE, len(ids)), dtype=np.uint64)])
        self.shifts = _powers(_INVERSE, len(ids))

    def windows(self, length: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the windows that begin at ``starts``, else of all."""
        if starts is None:
            starts = np.arange(max(len(self.ids) - length + 1, 0))
        return (self.sums[starts + length] - self.sums[starts]) * self.shifts[starts]


def tile(item: Running, text: Running, starts: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (length, place in item, place in text), found
    longest first. ``starts`` are the places in the text where any may begin."""
    used_item, used_text = np.zeros(len(item.ids), bool), np.zeros(len(text.ids), bool)
    tiles: list[tuple[int, int, int]] = []
    length = max(least, min(_FIRST_LENGTH, len(item.ids)))
    while True:
        places = defaultdict(list)
        for i, h in enumerate(item.windows(length).tolist()):
            if not used_item[i : i + length].any():
                places[h].append(i)
        usable = starts[starts + length <= len(text.ids)]
        found = []
        for j, h in zip(usable.tolist(), text.windows(length, usable).tolist()):
            for i in places.get(h, ()):
                most = min(len(item.ids) - i, len(text.ids) - j)
                same = (item.ids[i : i + most] == text.ids[j : j + most]) & ~used_item[i : i + most] & ~used_text[j : j + most]
                run = most if same.all() else int(np.argmin(same))
                if run >= length:
                    found.append((-run, i, j))
        longest = -min(found)[0] if found else 0
        if longest > 2 * length:  # look for the long runs alone first
            length = longest
            continue
        for run, i, j in sorted(found):
            if not used_item[i : i - run].any() and not used_text[j : j - run].any():
                used_item[i : i - run] = used_text[j : j - run] = True
                tiles.append((-run, i, j))
        if not found:
            if length == least:
                return tiles
            length = max(least, length // 2)


@dataclass(frozen=True)
class Block:
    """Benchmark items with the hashes of all their shortest runs."""

    keys: list[Any]
    items: list[Running]
    words: dict[bytes, int]
    seeds: np.ndarray
    owners: np.ndarray

    @staticmethod
    def of(rows: list[tuple[Any, str]]) -> Block:
        words: dict[bytes, int] = {}
        keys, items = [], []
        for key, text in rows:
            ids = [words.setdefault(w, len(words)) for w in plain_words(text)]
            if len(ids) >= LEAST_RUN:
                keys.append(key)
                items.append(Running(np.array(ids, np.int64)))
        hashes = [np.unique(item.windows(LEAST_RUN)) for item in items]
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        owners = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        order = np.argsort(seeds, kind="stable")
        return Block(keys, items, words, seeds[order], owners[order])

    def leaks(self, text: str | None) -> Iterator[tuple[Any, float, int]]:
        """Items that the text covers well enough: (key, coverage, runs)."""
        words = plain_words(text)
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        gaps = np.concatenate([[0], np.cumsum(ids < 0)])
        starts = np.flatnonzero(gaps[LEAST_RUN:] == gaps[:-LEAST_RUN])
        if not len(starts) or not len(self.seeds):
            return
        running = Running(ids)
        hashes = running.windows(LEAST_RUN, starts)
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, side="right")
        shared = defaultdict(list)
        for k in np.flatnonzero(last > first).tolist():
            for owner in self.owners[first[k] : last[k]].tolist():
                shared[owner].append(starts[k])
        for owner, places in sorted(shared.items()):
            item = self.items[owner]
            if LEAST_RUN * len(places) < LEAST_COVERAGE * len(item.ids):
                continue  # so few places can't cover enough
            tiles = tile(item, running, np.array(places))
            coverage = sum(run for run, _, _ in tiles) / len(item.ids)
            if coverage >= LEAST_COVERAGE:
                yield self.keys[owner], coverage, len(tiles)


def blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """The benchmark's items (item_id, text) in blocks of about ``chars``."""
    known = benchmark.where("text is not null").select("item_id", "text")
    count = int((known.agg(F.sum(F.length("text"))).first()[0] or 0) // chars) + 1
    for i in range(count):
        yield Block.of([tuple(r) for r in known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, coverage, runs), one for each leaked item of each
    document."""
    doc_id, item_id = docs.schema["doc_id"], benchmark.schema["item_id"]
    schema = StructType([doc_id, StructField("item_id", item_id.dataType)]).add("coverage", "double").add("runs", "long")

    def compare(block: Block):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column("doc_id"), batch.column("text")
                rows = [(k, *leak) for k, text in enumerate(texts) for leak in block.leaks(text.as_py())]
                if not rows:
                    continue
                at, items, coverage, runs = map(list, zip(*rows))
                found = [ids.take(pa.array(at, pa.int64())), pa.array(items), pa.array(coverage, pa.float64()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays(found, schema.names)

        return leaks

    parts = [docs.select("doc_id", "text").mapInArrow(compare(block), schema) for block in blocks(benchmark)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without a leaked item."""

    def clean(block: Block):
        @F.arrow_udf("boolean")
        def check(texts: pa.Array) -> pa.Array:
            return pa.array([next(block.leaks(text.as_py()), None) is None for text in texts], pa.bool_())

        return check("text")

    for block in blocks(benchmark):
        docs = docs.where(clean(block))
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents of the folder contain."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
