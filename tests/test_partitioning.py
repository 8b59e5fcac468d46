"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tidewatch.functions.sentiment import Lexicon, with_sentiment
from tidewatch.operators import analytics as A
from tidewatch.operators import enrich
from tidewatch.operators import series as S


@pytest.fixture(scope="module")
def tables(spark):
    path = folder("odd")
    lex = Lexicon.from_table(spark.read.parquet(f"{path}/lexicon.parquet"))
    posts = with_sentiment(enrich.flag_posts(spark.read.parquet(f"{path}/post_snapshots.parquet")), lex)
    repos = enrich.flag_repos(spark.read.parquet(f"{path}/repo_snapshots.parquet"))
    coins = enrich.flag_coins(spark.read.parquet(f"{path}/coin_snapshots.parquet"))
    return posts, repos, coins


JOBS = {
    "community_daily_metrics": lambda p, r, c: A.community_daily_metrics(p),
    "latest_post_state": lambda p, r, c: A.latest_post_state(p),
    "author_ai_activity": lambda p, r, c: A.author_ai_activity(p),
    "topic_popularity": lambda p, r, c: A.topic_popularity(r),
    "coin_performance": lambda p, r, c: A.coin_performance(c),
    "top_coins_by_market_cap": lambda p, r, c: A.top_coins_by_market_cap(c),
    "daily_summary": lambda p, r, c: S.daily_counts(p, r, c),
    "summary_history": lambda p, r, c: S.summary_history(p, r, c),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_for_any_partitioning(spark, tables, name):
    posts, repos, coins = tables
    runs = []
    for parts in (1, 7):
        shuffled = [t.repartition(parts, F.rand(seed=parts)) for t in (posts, repos, coins)]
        rows = [tuple(r) for r in JOBS[name](*shuffled).collect()]
        # Sums of doubles may differ in the last bits with the summation order.
        runs.append(sorted(rows, key=lambda r: repr([x for x in r if not isinstance(x, float)])))
    assert len(runs[0]) == len(runs[1])
    for a, b in zip(*runs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12)
            else:
                assert x == y
