import corpus_pipeline
from corpus_rows import documents, prose


def test_stages_keep_clean_documents(spark, scratch):
    item = prose(900, 30)
    junk = [" ".join(f"{w}$$$" for w in prose(i, 80).split()) for i in range(40)]
    clean = [prose(i, 120) for i in range(100, 180)]
    texts = [*junk, *clean, clean[0], f"{prose(300, 60)} {item}", None, ""]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = {r.doc_id: r for r in docs.collect()}
    assert {i for i in rows if 40 <= i < 120} == set(range(40, 120))
    assert not {i for i in rows if i < 40 or i == 121}
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert corpus_pipeline.run(spark, scratch).columns == docs.columns
