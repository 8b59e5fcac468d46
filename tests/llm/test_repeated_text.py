import random
from collections import Counter

from corpus_rows import documents, found, prose

from tidewatch.llm import repeated_text
from tidewatch.llm.repeated_text import LENGTH, drop_repeats
from tidewatch.llm.suffix_array import repeated_starts, suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 50))] + [0]
        assert suffix_array(text, 6) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_starts_equal_counting():
    draw = random.Random(4)
    for _ in range(300):
        texts = [draw.choices([7, 8], k=draw.randint(0, 14)) for _ in range(4)]
        times = Counter(tuple(t[i : i + 3]) for t in texts for i in range(len(t) - 2))
        plain = [[i for i in range(len(t) - 2) if times[tuple(t[i : i + 3])] > 1] for t in texts]
        assert repeated_starts(texts, 3) == plain


def expected(texts):
    """Plain version: count every string of the length in all texts."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    left = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if times[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        left.append(bytes(c for c, g in zip(d, gone) if not g).decode("utf-8", "ignore"))
    return left


def test_only_repeated_passages_go(spark):
    shared, text = prose(1, 90), prose(2, 300)
    edited = [text[:k] + "#" + text[k + 1 :] for k in range(100, 1400, 90)]  # near copies
    texts = [
        None, "", "short", "short", shared, prose(3, 40) + shared + prose(4, 40), prose(5, 10) + shared[20:], shared[:-30] + "end",
        text, text, *edited, "ab" * 300, "x" * 199, "x" * 199, "y" * 450, prose(6, 50) * 3, prose(7, 20) + shared[50 : 50 + LENGTH], prose(8, 400),
    ]
    docs = documents(spark, texts, clashing=True)
    done = drop_repeats(docs)
    assert done.columns == docs.columns
    assert [r.text for _, r in sorted(found(done).items())] == expected(texts)
    assert drop_repeats(docs.limit(0)).count() == 0


def test_no_suffix_array_takes_a_crowd(spark, monkeypatch):
    shared = prose(1, 60)
    texts = [prose(i, 40) + shared + prose(100 + i, 40) for i in range(30)]
    texts += [prose(i % 3, 40)[-9:] + shared + prose(100 + i % 4, 40)[:12] for i in range(24)]
    sizes = []

    def sort(shards):
        sizes.extend(r["count"] for r in shards.groupBy("shard").count().collect())
        return in_shards(shards)

    in_shards = repeated_text._repeats_in_shards
    monkeypatch.setattr(repeated_text, "_repeats_in_shards", sort)
    monkeypatch.setattr(repeated_text, "_CROWD", 5, raising=False)
    assert [r.text for _, r in sorted(found(drop_repeats(documents(spark, texts))).items())] == expected(texts)
    assert 1 < max(sizes) <= 5


def test_stretches_of_equal_rows_are_kept_once(spark):
    docs = documents(spark, [prose(1, 90)])
    copies = lambda n: docs.crossJoin(spark.range(n)).select(docs.columns)
    sizes = lambda n: [len(r.found) for r in repeated_text._covered(copies(n)).collect()]
    assert sizes(6) == sizes(2) * 3
