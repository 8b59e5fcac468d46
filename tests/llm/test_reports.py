"""The corpus reports over a folder of tables equal plain Python over the same texts.
All texts are made up."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash

from corpus_rows import documents, found, prose
from tidewatch.llm.line_dedup import line_dedup_report
from tidewatch.llm.repeated_text import repeated_text_report
from tidewatch.llm.simhash import fingerprint_groups

BLANKS = " \t\n\x0b\x0c\r"
LONG = prose(1, 90)
TEXTS = [
    None, "", "\n", LONG, "Start " + LONG + "\nend", LONG[:400] + prose(2, 40), prose(3, 60), prose(3, 60) + " more", "x" * 450,
    "A Shared Line\nown text here", "  a shared line\t\nshort\nA shared line", "short\nother ending line", "é" * 120, prose(4, 300), LONG, "one two",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS, first=3).write.parquet(f"{path}/documents.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_repeated_lines(spark, corpus):
    lines = {i: (t or "").split("\n") for i, t in enumerate(TEXTS, 3)}
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for i, each in lines.items():
        for line in each:
            holders[key(line)].add(i)
    got = found(line_dedup_report(spark, corpus))
    assert len(got) == len(TEXTS)
    for i, each in lines.items():
        kept = [line for line in each if len(key(line)) < 10 or min(holders[key(line)]) == i]
        expected = (len(each), len(each) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == expected


def test_repeated_passages(spark, corpus):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS, 3)}
    strings = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    got = found(repeated_text_report(spark, corpus))
    assert len(got) == len(TEXTS)
    for i, d in data.items():
        gone = {b for k in range(len(d) - 199) if strings[d[k : k + 200]] > 1 for b in range(k, k + 200)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        expected = (len(d), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == expected


def test_fingerprints(spark, corpus):
    prints = {}
    for i, text in enumerate(TEXTS, 3):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = found(fingerprint_groups(spark, corpus))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
