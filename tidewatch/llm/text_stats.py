"""Counts and ratios that describe one text, shared by the quality operators."""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: What ``describe`` counts, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What ``describe`` measures for the models, in order.
FEATURES = (
    "log_words",
    "word_length",
    "symbols_per_word",
    "repeated_line_share",
    "repeated_window_share",
    "distinct_word_share",
    "echoed_word_share",
    "upper_case_share",
    "digit_share",
    "exclamations_per_word",
    "stops_per_word",
    "words_per_line",
    "non_ascii_share",
    "compressed_share",
)

_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_NON_ASCII = bytes(range(128, 256))
_CONTINUATION = bytes(range(128, 192))
_CHUNK = 1 << 20


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    if len(words) <= width:
        return 0
    windows = list(map(hash, zip(*(islice(words, i, None) for i in range(width)))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(windows)] += starts
    edges[width:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def _share_of(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def describe(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """``COUNTS`` and ``FEATURES`` of a whole text; a null text counts as empty.

    Words are runs without ASCII white space. Characters are code points.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    n = len(words)
    solid = data.translate(None, SPACES)
    chars = len(solid.translate(None, _CONTINUATION))
    symbols = _share_of(solid, SYMBOLS)
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    some, size = max(n, 1), max(len(solid), 1)
    packer = zlib.compressobj(1)
    packed = sum(len(packer.compress(data[i : i + _CHUNK])) for i in range(0, len(data), _CHUNK)) + len(packer.flush())
    return (n, chars, symbols, repeated_lines, repeated), (
        log1p(n),
        chars / some,
        symbols / some,
        repeated_lines / max(len(lines), 1),
        repeated / some,
        len(set(words)) / some,
        sum(map(eq, words, islice(words, 1, None))) / some,
        _share_of(solid, _UPPER) / size,
        _share_of(solid, _DIGITS) / size,
        data.count(b"!") / some,
        (data.count(b".") + data.count(b",")) / some,
        log1p(n / max(len(lines), 1)),
        _share_of(solid, _NON_ASCII) / size,
        packed / max(len(data), 1),
    )


def describe_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text, a row each."""
    rows = [describe(text.as_py()) for text in texts]
    counts = np.array([c for c, _ in rows], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([f for _, f in rows], float).reshape(-1, len(FEATURES))


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``features``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [c for c in batch.schema.names if c != "text"]
            features = pa.array(describe_texts(batch.column("text"))[1].tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), features], [*kept, "features"])

    kept = [f for f in rows.schema.fields if f.name != "text"]
    return rows.mapInArrow(measure, StructType([*kept, StructField("features", ArrayType(DoubleType()))]))
