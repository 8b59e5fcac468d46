import random

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.keywords import keyword_flag
from tidewatch.operators.keyword_index import flag_by_table, keyword_hits

PARTS = ["ai", "neural", "net", "c++", "Ünit", "a.b", "kit", "42", "x", "deep", "\\E", "(", "ß", "ｆｕｌｌ", "😀", ".net"]


def texts(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) + draw.choice(["", "", " ", "-", "\n"]) for _ in range(draw.randrange(8))) for _ in range(n)]


@pytest.mark.parametrize("whole_word", [False, True])
def test_flags_equal_one_condition_per_keyword(spark, whole_word):
    rows = [(t, None if i % 7 else b) for i, (t, b) in enumerate(zip(texts(1, 300), texts(2, 300)))] + [(None, None), ("", "")]
    posts = spark.createDataFrame(rows, "title string, selftext string")
    keywords = [k for k in texts(3, 25) if any(c.isalnum() for c in k)] + ["AI", "net", "deep-"]
    table = spark.createDataFrame([(k,) for k in [*keywords, None, ""]], "keyword string")
    got = flag_by_table(posts, ["title", "selftext"], table, whole_word)
    want = posts.withColumn("ai_related", keyword_flag(["title", "selftext"], [k.lower() for k in keywords], whole_word))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert 0 < got.where("ai_related").count() < len(rows)
    assert got.columns == want.columns


def test_fifty_thousand_keywords(spark):
    # numbered names, of which the texts mention every hundredth
    keywords = spark.range(50_000).select(F.format_string("project %d-x", "id").alias("keyword"))
    found = spark.range(0, 60_000, 100).select("id", F.format_string("see Project %d-X!", "id").alias("text"))
    flagged = flag_by_table(found, ["text"], keywords, whole_word=True)
    assert {r.id: r.ai_related for r in flagged.collect()} == {i: i < 50_000 for i in range(0, 60_000, 100)}


def test_each_hit_once_and_no_keywords(spark):
    texts = spark.createDataFrame([(1, "a b a b"), (2, "ab")], "text_id int, text string")
    keywords = spark.createDataFrame([("a",), ("A",), ("a b",), ("b a b a",)], "keyword string")
    assert sorted(map(tuple, keyword_hits(texts, keywords, True).collect())) == [(1, "a"), (1, "a b")]
    assert sorted(map(tuple, keyword_hits(texts, keywords).collect())) == [(1, "a"), (1, "a b"), (2, "a")]
    assert keyword_hits(texts, keywords.limit(0)).count() == 0
