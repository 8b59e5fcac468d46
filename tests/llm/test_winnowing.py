import random

import numpy as np
import pytest
from corpus_rows import documents, found, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm import winnowing
from tidewatch.llm.winnowing import fingerprint, fingerprints, gram_hashes, likeness, with_fingerprints


def plain_positions(text, gram, window):
    """The rightmost minimum of each window, one window after the other."""
    if not text:
        return []
    gram = min(gram, len(text))
    one = lambda run: int(gram_hashes(np.array([ord(c) for c in run], np.uint32), gram)[0])
    hashes = [one(text[i : i + gram]) for i in range(len(text) - gram + 1)]
    window = min(window, len(hashes))
    return sorted({max(range(i, i + window), key=lambda p: (-hashes[p], p)) for i in range(len(hashes) - window + 1)})


@settings(max_examples=150, deadline=None)
@given(st.text("abß😀", max_size=60), st.integers(1, 7), st.integers(1, 9))
def test_positions_equal_a_window_by_window_search(text, gram, window):
    assert fingerprint(text, gram, window).positions.tolist() == plain_positions(text, gram, window)


@pytest.mark.parametrize("gram, window", [(5, 4), (8, 16), (13, 1)])
def test_blocks_change_nothing(monkeypatch, gram, window):
    text = prose(4, 300) + "x" * 100
    whole = fingerprint(text, gram, window)
    monkeypatch.setattr(winnowing, "_BLOCK", 17)
    assert str(fingerprint(text, gram, window)) == str(whole)


def test_every_shared_passage_is_caught():
    draw = random.Random(8)
    length = winnowing.GRAM + winnowing.WINDOW - 1
    for seed in range(60):
        passage = prose(seed, 60)[:length]
        a = prose(seed + 100, draw.randrange(80)) + passage + prose(seed + 200, draw.randrange(80))
        b = prose(seed + 300, draw.randrange(80)) + passage + prose(seed + 400, draw.randrange(80))
        one, other = fingerprint(a), fingerprint(b)
        shared = set(one.hashes.tolist()) & set(other.hashes.tolist())
        places = [p for p, h in zip(one.positions.tolist(), one.hashes.tolist()) if h in shared]
        assert any(a.index(passage) <= p < a.index(passage) + length for p in places)


def test_likeness():
    one, other = prose(1, 2000), prose(2, 2000)
    half = len(one) // 2
    assert likeness(fingerprint(one), fingerprint(one)) == 1
    assert likeness(fingerprint(one), fingerprint(other)) < 0.01
    assert 0.4 < likeness(fingerprint(one), fingerprint(one[:half] + other[:half])) < 0.6
    assert likeness(fingerprint(""), fingerprint(None)) == 1
    assert likeness(fingerprint(""), fingerprint("a")) == 0


def test_tables_of_texts(spark):
    texts = [None, "", "a", "A", "a", prose(1, 500), prose(1, 500), "same " * 5000]
    rows = found(fingerprints(documents(spark, texts, clashing=True)))
    assert {i: r.fingerprint for i, r in rows.items()} == {i: str(fingerprint(t)) for i, t in enumerate(texts)}
    assert rows[5].fingerprint == rows[6].fingerprint != rows[0].fingerprint == rows[1].fingerprint == ""
    pairs = spark.createDataFrame([(1, texts[5], texts[6]), (None, None, "a")], "`my id` int, old string, new string")
    done = with_fingerprints(pairs, {"old": "old_print", "new": "new_print"}, {"alike": ("old", "new")})
    assert done.columns == ["my id", "old_print", "new_print", "alike"]
    assert sorted(r.alike for r in done.collect()) == [0, 1]
    assert fingerprints(documents(spark, texts).limit(0)).count() == 0
