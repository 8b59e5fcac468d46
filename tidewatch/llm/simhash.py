"""SimHash near-duplicates: link documents whose fingerprints differ in few bits.

A 64-bit fingerprint is cut into so few segments that, within the allowed
distance, some segment differs by one bit at most. Two fingerprints can link
only if they have that segment in common once one of its bits is left out, so
an equality join on such variants finds every candidate pair, and the distance
of whole fingerprints decides.

Equal fingerprints are joined to one node first, so groups of copies cost
nothing. Null and empty texts have fingerprint zero and link like any other.
Documents without an id get a fingerprint, and a component if a document with an
id is in it. Extra columns are ignored, or kept by ``keep_first_copies``, which
decides by row: neither rows that share an id nor rows without one go or stay with
each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.staging import saved, table
from tidewatch.operators.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash over the XXH64 of all shingles, repeats included: a bit is set if
    more than half of the hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    ones, n = np.zeros(64, np.int64), len(words) - width + 1
    for done in range(0, n, _BLOCK):
        block = np.fromiter(hashes, "<u8", min(_BLOCK, n - done))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, version, fingerprint) with the fingerprint as a signed 64-bit
    number. ``version`` tells apart the texts of rows that share an id."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), width) for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("version"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "fingerprint"])

    read = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return read.mapInArrow(take, "doc_id long, version long, fingerprint long")


def _variants(nodes: DataFrame, bits: int, side: int) -> DataFrame:
    """Rows (slot, rest, f): each segment whole, and with one bit left out.

    A bit is left out only where it equals ``side``. Joining side 0 with side 1
    therefore meets a pair at the very bit in which its segments differ, once.
    """
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    slots = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        slots.append((64 + low, segment, 0))
        slots += [(bit, segment - (1 << bit), 1 << bit) for bit in range(low, high)]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")
    slot = F.explode(F.array(*(F.struct(F.lit(n).alias("slot"), signed(m).alias("mask"), signed(o).alias("out")) for n, m, o in slots)))
    spread = nodes.select("fingerprint", slot.alias("cut")).select("fingerprint", "cut.*")
    out = F.col("fingerprint").bitwiseAND(F.col("out"))
    return spread.where((F.col("out") == 0) | ((out != 0) == F.lit(bool(side)))).select(
        "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), F.col("fingerprint").alias(f"f{side}")
    )


def links(nodes: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs (f0, f1) of different fingerprints within ``bits`` bits."""
    near = F.bit_count(F.col("f0").bitwiseXOR(F.col("f1"))) <= bits
    # the variants are far larger than the nodes, by whose size Spark would broadcast them
    pairs = _variants(nodes, bits, 0).hint("merge").join(_variants(nodes, bits, 1), ["slot", "rest"])
    return pairs.where(near & ((F.col("slot") < 64) | (F.col("f0") < F.col("f1")))).select("f0", "f1")


def _components(prints: DataFrame, bits: int) -> DataFrame:
    """Rows (fingerprint, component, component_id): the smallest fingerprint and
    the smallest doc_id that can be reached."""
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    reached = connected_components(links(nodes, bits), "f0", "f1").withColumnRenamed("node", "fingerprint")
    grouped = saved(nodes.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    first = saved(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component-first")
    return saved(grouped.join(first, "component").select("fingerprint", "component", "component_id"), "fingerprint-components")


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest
    doc_id that can be reached over links of at most ``bits`` differing bits."""
    prints = saved(fingerprints(docs, width), "fingerprints")
    return prints.join(_components(prints, bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """``docs``, with all columns, but one row of each component: the one with the
    smallest id, rows without an id last. Of several texts with that id one stays,
    and of rows that are equal in id and text too."""
    prints = saved(fingerprints(docs, width), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "version")
    rows = prints.join(_components(prints, bits), "fingerprint").groupBy("component", place.alias("place")).agg(F.count("*").alias("rows"))
    rows = saved(rows, "component-rows")
    first = rows.groupBy("component").agg(F.min("place").alias("place"))
    # joined by component and place, so a component with very many rows spreads over all tasks
    later = saved(rows.join(first, ["component", "place"], "left_anti").select("place"), "later-copies")
    repeated = saved(rows.where("rows > 1").join(first, ["component", "place"], "left_semi").select("place"), "repeated-rows")
    id_ = F.col("doc_id").cast("long")
    whole = docs.select(F.struct("*").alias("row"), F.struct(id_.isNull().alias("nameless"), id_.alias("doc_id"), F.xxhash64("text").alias("version")).alias("place"))
    kept = whole.join(later, "place", "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, "place", "left_semi").dropDuplicates(["place"])
        kept = kept.join(repeated, "place", "left_anti").unionByName(once)
    return kept.select("row.*")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, the fingerprint in hex."""
    found = near_copies(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
