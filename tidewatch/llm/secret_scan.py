"""Secret scan that links the parts of multi-part credentials.

Some strings give themselves away: assigned passwords and tokens, cloud access
keys, long hex numbers. Others are weak evidence: an account name, an opaque
string, the address of a service. Those are reported only where the parts that
complete them stand in the same scope, a stretch of text without an empty line,
however long: a private key can part an account from the rest of its credential.
No text counts twice: a part is completed by others beside it, and a string inside
of an account, an address or a stand-alone secret is no opaque string of its own.
Parts are looked up by position, so a text with many parts takes no more than a
search for each.

Null and empty texts have no secrets. Repeated rows get equal results; extra
columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import table

#: Kinds in the order of spans that start together. The first three stand alone.
KINDS = ("assign", "access", "hex", "account", "opaque", "endpoint")


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(r"""(?i:user(?:name)?|login|account|(?:client|key)_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.ASCII)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z+/_-]*[a-z0-9])[A-Za-z0-9+/_-]{32,}")
_ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+[^\s\"'<>]*")
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")


def plain_secrets(text: str) -> list[Span]:
    """Secrets that need no other part, leftmost first within each kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


class _Places:
    """Where spans stand. None of them reaches beyond its scope."""

    def __init__(self, *spans: Span):
        self.starts, self.ends = sorted(s.start for s in spans), sorted(s.end for s in spans)

    def overlap(self, span: Span) -> bool:
        return bisect_left(self.starts, span.end) > bisect_right(self.ends, span.start)

    def beside(self, span: Span, scope: tuple[int, int]) -> bool:
        """Whether one of the spans stands in the scope without touching ``span``."""
        after, before = bisect_left(self.starts, span.end), bisect_right(self.ends, span.start)
        return (after < len(self.starts) and self.starts[after] < scope[1]) or (before > 0 and self.ends[before - 1] > scope[0])


def linked_parts(text: str, plain: list[Span]) -> list[Span]:
    """Weak parts whose complements co-occur: an account with a secret, an opaque
    string with an identifier, an endpoint with both."""
    accounts = [Span(m.start(), 3, m.end()) for m in _ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    identifiers = accounts + [s for s in plain if s.kind == 1]
    if not identifiers:
        return []
    endpoints = [Span(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    named, taken = _Places(*accounts), _Places(*plain, *accounts, *endpoints)
    opaque = [s for s in (Span(m.start(), 4, m.end()) for m in _OPAQUE.finditer(text)) if not taken.overlap(s)]
    secrets = _Places(*opaque, *(s for s in plain if s.kind == 0 or s.kind == 2 and not named.overlap(s)))
    known = _Places(*identifiers)
    ends = [0, *(m.end() for m in _SCOPE_END.finditer(text)), len(text)]

    def complete(span: Span, *needed: _Places) -> bool:
        i = bisect_left(ends, span.start + 1)
        return all(others.beside(span, (ends[i - 1], ends[min(i, len(ends) - 1)])) for others in needed)

    found = [s for s in accounts if complete(s, secrets)] + [s for s in opaque if complete(s, known)]
    return found + [s for s in endpoints if complete(s, known, secrets)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: the number of stand-alone secrets of each kind, a digest of
    their spans, and all spans as kind:start:end in code points."""
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[], [], []]
            digests, spans = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = plain_secrets(text)
                for kind, count in enumerate(counts):
                    count.append(sum(s.kind == kind for s in plain))
                digests.append(sha256(",".join(map(str, sorted(plain))).encode()).hexdigest())
                spans.append(",".join(map(str, sorted(plain + linked_parts(text, plain)))))
            found = [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document of the folder."""
    return scan_secrets(table(spark, folder, "documents"))
