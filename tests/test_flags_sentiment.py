import pytest
import regex

from conftest import folder
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import Lexicon, score_by_join, with_sentiment
from tidewatch.operators import enrich


def _flags(spark, rows, fn, cols):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return [r.ai_related for r in fn(df).collect()]


def test_post_flag_substring_cases(spark):
    rows = [("He said so", ""), ("PyTorch 2", None), ("Rust news", None), (None, None), ("neural\nnetwork", "")]
    assert _flags(spark, rows, enrich.flag_posts, ["title", "selftext"]) == [True, True, False, False, False]


def test_post_flag_whole_word_cases(spark):
    rows = [("He said so", ""), ("AI, now", None), ("PyTorch 2", ""), ("machine-learning", ""),
            ("ai", None), ("xai", ""), ("ａｉ", "")]
    got = _flags(spark, rows, lambda d: enrich.flag_posts(d, whole_word=True), ["title", "selftext"])
    assert got == [False, True, True, False, True, False, False]


def test_repo_and_coin_flags(spark):
    assert _flags(spark, [("OpenCV-demo", None), ("ai-tools", None)], enrich.flag_repos,
                  ["name", "description"]) == [True, False]
    assert _flags(spark, [("Chainlink", "chainlink"), ("Bitcoin", "bitcoin")], enrich.flag_coins,
                  ["name", "id"]) == [True, False]


def test_flag_laws_on_dirty_posts(spark):
    posts = spark.read.parquet(folder("odd") + "/post_snapshots.parquet")
    both = enrich.flag_posts(posts).withColumnRenamed("ai_related", "sub")
    both = enrich.flag_posts(both, whole_word=True).withColumnRenamed("ai_related", "whole")
    upper = posts.withColumn("title", F.upper("title")).withColumn("selftext", F.upper("selftext"))
    upper_flags = enrich.flag_posts(upper).select(F.col("ai_related").alias("up"))
    assert both.where("whole AND NOT sub").count() == 0
    assert both.where("sub IS NULL OR whole IS NULL").count() == 0
    assert [r.sub for r in both.collect()] == [r.up for r in upper_flags.collect()]


LEX = [("great", "word", 0.8), ("good", "word", 0.7), ("bad", "word", -0.6), ("very", "intensifier", 1.3),
       ("not", "negation", -0.5), ("best", "word", 1.0), ("extremely", "intensifier", 1.5)]


def _score(spark, texts):
    df = spark.createDataFrame([(t, "") for t in texts], "title string, selftext string")
    return [r.sentiment_score for r in with_sentiment(df, Lexicon(LEX)).collect()]


def test_sentiment_examples(spark):
    got = _score(spark, ["not great", "very good", "", "nothing here", "Not Great", "not very good",
                         "extremely best", "good bad", "don't good", "good, good!"])
    want = [-0.4, 0.91, 0.0, 0.0, -0.4, 0.7 * 1.3 * -0.5, 1.0, 0.05, 0.7, 0.7]
    assert all(abs(g - w) < 1e-12 for g, w in zip(got, want)), got


def _brute_force(text, lexicon):
    entries = {w: (k, v) for w, k, v in lexicon}
    toks = regex.findall(r"[\p{L}\p{Nd}']+", text.lower())
    parts = []
    for i, t in enumerate(toks):
        e = entries.get(t)
        if not e or e[0] != "word":
            continue
        value = e[1]
        j = i - 1
        if j >= 0 and entries.get(toks[j], ("",))[0] == "intensifier":
            value *= entries[toks[j]][1]
            j -= 1
        if j >= 0 and entries.get(toks[j], ("",))[0] == "negation":
            value *= entries[toks[j]][1]
        parts.append(value)
    if not parts:
        return 0.0
    return max(-1.0, min(1.0, sum(parts) / len(parts)))


def test_sentiment_matches_brute_force_on_dirty_posts(spark):
    path = folder("odd")
    lex_rows = spark.read.parquet(path + "/lexicon.parquet").collect()
    lexicon = [(r.word, r.kind, r.polarity if r.kind == "word" else r.intensity) for r in lex_rows]
    posts = spark.read.parquet(path + "/post_snapshots.parquet")
    scored = with_sentiment(posts, Lexicon.from_table(spark.read.parquet(path + "/lexicon.parquet")))
    mismatches = 0
    for r in scored.select("title", "selftext", "sentiment_score").collect():
        text = (r.title or "") + " " + (r.selftext or "")
        if abs(_brute_force(text, lexicon) - r.sentiment_score) > 1e-9:
            mismatches += 1
    assert mismatches == 0


def test_join_scorer_agrees_with_inline_scorer(spark):
    path = folder("odd")
    lex = spark.read.parquet(path + "/lexicon.parquet")
    posts = spark.read.parquet(path + "/post_snapshots.parquet").select("id", "run_date", "title", "selftext")
    inline = with_sentiment(posts, Lexicon.from_table(lex)).select("id", "run_date", "title", "sentiment_score")
    joined = score_by_join(posts, lex).select("id", "run_date", "title",
                                              F.col("sentiment_score").alias("joined"))
    rows = inline.join(joined, ["id", "run_date", "title"]).where(
        F.abs(F.col("sentiment_score") - F.col("joined")) > 1e-9)
    assert rows.count() == 0


def test_flag_laws_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    words = st.sampled_from(["ai", "AI", "said", "Neural Network", "neural\nnetwork", "PyTorch", "nlp-kit",
                             "x", "über", "٣", "machine learning", "MACHINE-LEARNING", " ", ",", "é"])
    texts = st.lists(words, max_size=8).map("".join)

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.tuples(texts, st.one_of(st.none(), texts)), min_size=1, max_size=40))
    def check(rows):
        df = spark.createDataFrame(rows, "title string, selftext string")
        sub = enrich.flag_posts(df).select(F.col("ai_related").alias("sub"))
        whole = enrich.flag_posts(df, whole_word=True).select(F.col("ai_related").alias("whole"))
        upper = enrich.flag_posts(df.select(F.upper("title").alias("title"), F.upper("selftext").alias("selftext")))
        got = list(zip([r.sub for r in sub.collect()], [r.whole for r in whole.collect()],
                       [r.ai_related for r in upper.collect()]))
        for (title, body), (s, w, u) in zip(rows, got):
            text = (title + " " + (body or "")).lower()
            assert s == any(k in text for k in ("ai", "artificial intelligence", "machine learning",
                                                "deep learning", "neural network", "nlp", "computer vision",
                                                "tensorflow", "pytorch"))
            assert s == u and (s or not w)

    check()


def test_sentiment_on_a_streaming_frame(spark, scratch):
    src = f"{scratch}/in"
    spark.createDataFrame([("not great", ""), ("very good", None)], "title string, selftext string") \
        .write.parquet(src)
    stream = spark.readStream.schema("title string, selftext string").parquet(src)
    scored = with_sentiment(stream, Lexicon(LEX))
    query = (scored.writeStream.format("memory").queryName("scored_stream")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(r.sentiment_score for r in spark.table("scored_stream").collect())
    assert got == pytest.approx([-0.4, 0.91])


def test_scores_do_not_depend_on_the_size_of_the_lexicon(spark):
    path = folder("sf0.001")
    posts, lexicon = spark.read.parquet(f"{path}/post_snapshots.parquet"), spark.read.parquet(f"{path}/lexicon.parquet")
    rows = lambda lex: sorted(with_sentiment(posts, lex).select("id", "run_date", "sentiment_score").collect(), key=str)
    expected = rows(lexicon)
    for size in (5_000, 50_000):
        filler = spark.range(size).selectExpr("concat('zzfiller', id) word", "0.5D polarity", "0.5D subjectivity", "double(null) intensity", "'word' kind")
        assert rows(lexicon.unionByName(filler)) == expected
