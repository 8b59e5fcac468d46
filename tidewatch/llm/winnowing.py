"""Document fingerprints by winnowing: few hashes that still betray every copied passage.

Every run of ``GRAM`` characters has a rolling hash. Of each ``WINDOW`` hashes in
a row the smallest is kept, the rightmost one if several are equal, with its
position. So two texts that share a passage of ``GRAM + WINDOW - 1`` characters
always share a hash, wherever the passage stands, and passages under ``GRAM``
characters never count. The positions lead back to the passage.

A text with fewer characters than a run has one hash, of the whole text, and
empty or null text has none. Equal texts have equal fingerprints. Very long
texts are hashed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 32
WINDOW = 64
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


class Fingerprint(NamedTuple):
    """Kept hashes in the order of their positions."""

    positions: np.ndarray
    hashes: np.ndarray

    def __str__(self) -> str:
        """position:hash for each kept hash, comma-joined."""
        return ",".join(f"{p}:{h:x}" for p, h in zip(self.positions.tolist(), self.hashes.tolist()))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread polynomial values evenly, so that small ones are no special texts."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes ^ (hashes >> np.uint64(32))) >> np.uint64(32)


def gram_hashes(chars: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """The hash of each run of ``gram`` code points. Runs are put together from
    runs of half the length, all positions at once."""
    total, length = np.zeros(len(chars) + 1, np.uint64), 0
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    single = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    for bit in bin(gram)[2:]:
        total = total[: len(total) - length] * power(length) + total[length:]
        length *= 2
        if bit == "1":
            total = total[:-1] * power(1) + single[length:]
            length += 1
    return _mixed(total)


def window_minima(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The positions that are smallest in some window, the rightmost of equals."""
    window = min(window, len(hashes))
    best, length = np.arange(len(hashes)), 1
    while length < window:
        step = min(length, window - length)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[left] < hashes[right], left, right)
        length += step
    return np.unique(best)


def fingerprint(text: str | None, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """The winnowed hashes of a text and their positions in code points."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(chars):
        return Fingerprint(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    gram = min(gram, len(chars))
    kept, hashes = [], []
    # blocks overlap by a window, so every window lies within one of them
    for start in range(0, max(len(chars) - gram - window + 2, 1), _BLOCK):
        found = gram_hashes(chars[start : start + _BLOCK + gram + window - 2], gram)
        places = window_minima(found, window)
        kept.append(places + start)
        hashes.append(found[places])
    positions, first = np.unique(np.concatenate(kept), return_index=True)
    return Fingerprint(positions, np.concatenate(hashes)[first])


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """The share of the distinct hashes of two fingerprints that both have, from 0
    to 1: texts that have one half in common come to about 0.5. Two empty texts
    are alike, an empty text is unlike any other."""
    one, other = np.unique(a.hashes), np.unique(b.hashes)
    if not len(one) + len(other):
        return 1.0
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / (len(one) + len(other))


def with_fingerprints(texts: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``texts`` without the text columns named in ``columns``, but with the
    fingerprint of each under its new name. ``near`` names further columns with
    the likeness of two of the texts."""
    near = near or {}
    kept = [field for field in texts.schema.fields if field.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{c}` string" for c in columns.values()] + [f"`{c}` double" for c in near])
    names = [*(f.name for f in kept), *columns.values(), *near]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        print_of = lru_cache(4)(fingerprint)  # neighbouring rows often repeat a text
        for batch in batches:
            prints: dict[str, list[str]] = {c: [] for c in columns}
            alike: dict[str, list[float]] = {c: [] for c in near}
            for row in zip(*(batch.column(c) for c in columns)):
                found = {c: print_of(text.as_py()) for c, text in zip(columns, row)}
                for c, one in found.items():
                    prints[c].append(str(one))
                for c, (a, b) in near.items():
                    alike[c].append(likeness(found[a], found[b]))
            done = [pa.array(v, pa.string()) for v in prints.values()] + [pa.array(v, pa.float64()) for v in alike.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *done], names)

    return texts.select(*(F.col(f"`{f.name}`") for f in kept), *(F.col(f"`{c}`") for c in columns)).mapInArrow(take, schema)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint) for a table of documents."""
    return with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), {"text": "fingerprint"})
