import re
from collections import Counter

import numpy as np
from corpus_rows import documents, found, prose

from tidewatch.llm.boosting import fit_forest
from tidewatch.llm.quality_classifier import isotonic, learn_scorer, score_features
from tidewatch.llm.quality_rules import apply_rules, keep_documents, learn_rules
from tidewatch.llm.text_stats import COUNTS, describe, with_features

ODD = [None, "", " \n\t", "a", "one two three four five " * 4, "a b c\x1cd #$ é\n x \nx\n x ", "\n\n", "w " * 5000]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones():
    for text in ODD + [prose(i, 60) + prose(i % 7, 30) for i in range(40)]:
        assert describe(text)[0] == plain_counts(text)


def test_constrained_forest_falls_with_its_feature():
    draw = np.random.default_rng(1)
    x = draw.uniform(size=(2000, 2))
    y = (x[:, 0] + 0.3 * draw.normal(size=2000) < 0.5).astype(float)
    y[x[:, 0] > 0.9] = 1  # against the constraint
    forest = fit_forest(x, y, np.array([-1, 0]))
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(forest.probability(grid)) <= 1e-12).all()
    assert ((forest.probability(x) > 0.5) == y)[x[:, 0] < 0.9].mean() > 0.75
    assert fit_forest(x[:0], y[:0], np.array([0, 0])).probability(x[:3]).tolist() == [0.5] * 3


def junk(i):
    return " ".join(f"{w}$$$" for w in prose(i, 80).split())


def labelled(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i, 80) for i in range(240)] + ODD + [prose(1, 80)]
    docs = documents(spark, texts, clashing=True)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(160)] + [(5000, 1), (161, None)], "doc_id long, quality int")
    return docs, labels


def test_rules_judge_unlabelled_texts(spark):
    docs, labels = labelled(spark)
    forest = learn_rules(docs, labels)
    rows = found(apply_rules(docs, forest))
    assert all(rows[i].kept == (i % 4 > 0) for i in range(160, 240))
    for i, text in enumerate(ODD, 240):
        assert tuple(rows[i][c] for c in COUNTS) == plain_counts(text)
        n, repeated = rows[i].n_words, rows[i].n_repeat_words
        assert rows[i].base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (rows[i].base_failed and rows[i].kept)
    kept = keep_documents(docs, forest)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert apply_rules(docs.limit(0), learn_rules(docs.limit(0), labels)).count() == 0


def test_isotonic_pools_neighbours():
    assert isotonic(np.array([1, 1, 2, 1.0]), np.array([0, 1, 1, 1.0])).round(3).tolist() == [0, 0.667, 0.667, 1]


def test_classifier_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    stats = with_features(docs.select("doc_id", "text")).cache()
    known = stats.join(labels.where("quality is not null"), "doc_id").selectExpr("doc_id", "double(quality) label", "features")
    scores = found(score_features(stats, learn_scorer(known, calibrating=known.doc_id % 3 == 0)))
    assert len(scores) == docs.count()
    assert all(0 <= r.score <= 1 for r in scores.values())
    right = [(scores[i].score >= 0.5) == (i % 4 > 0) for i in range(160, 240)]
    assert sum(right) >= 76
    none = learn_scorer(known.limit(0), calibrating=known.doc_id % 3 == 0)
    assert {r.score for r in score_features(stats, none).collect()} == {0.5}
