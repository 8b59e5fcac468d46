from corpus_rows import documents, prose

from tidewatch.llm.decontamination import drop_leaks, find_leaks


def test_whole_reordered_and_partial_passages(spark):
    item = prose(50, 30)
    words = item.split()
    thirds = [" ".join(words[i : i + 10]) for i in (0, 10, 20)]
    texts = [
        f"{prose(1, 50)} {item} {prose(2, 9)}",
        f"{thirds[2]} {prose(3, 20)} {thirds[0]} {prose(4, 30)} {thirds[1].replace('a', 'A').replace(' ', ', ')}",
        f"{thirds[0]} {prose(5, 60)}",
        f"{thirds[0]} {thirds[0]} {thirds[0]}",
        " ".join(sorted(words)),
        None,
        "",
        prose(6, 400),
    ]
    docs = documents(spark, texts + texts[:1], clashing=True)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "only four words here"), (5, prose(51, 30))], "item_id long, text string")
    rows = sorted(map(tuple, find_leaks(docs, benchmark).collect()))
    assert rows == [(0, 1, 1.0, 1), (1, 1, 1.0, 3), (8, 1, 1.0, 1)]
    clean = drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5, 6, 7]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
