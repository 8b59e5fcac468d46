from collections import Counter

import numpy as np
from corpus_rows import documents

from tidewatch.llm.source_mixing import mix_sources, poisson_steps


def test_inverted_distribution_has_its_mean_and_variance():
    for rate in (0.0, 0.3, 1.0, 7.5, 900.0):
        low, chances = poisson_steps(rate)
        draws = low + np.searchsorted(chances, np.linspace(0, 1, 200_001)[:-1], side="right")
        assert abs(draws.mean() - rate) < 0.01 * max(rate, 0.1)
        assert abs(draws.var() - rate) < 0.02 * max(rate, 0.1)


def test_sources_reach_their_weights(spark):
    docs = documents(spark, ["abcd"] * 6000 + [None, ""], clashing=True)
    mixed = mix_sources(docs, {"s0": 3.0, "s1": 1.0, None: 1.0})
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    times = Counter(r.source for r in rows)
    assert "s2" not in times
    assert abs(times["s0"] / len(rows) - 0.6) < 0.03
    assert abs(times[None] / len(rows) - 0.2) < 0.03
    assert abs(len(rows) - 6000) < 300
    assert rows == mix_sources(docs, {"s0": 3.0, "s1": 1.0, None: 1.0}).collect()
    ids = [r.doc_id for r in rows]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    assert mix_sources(docs.limit(0)).count() == 0
