import re
from collections import Counter
from itertools import permutations

from corpus_rows import documents, prose

from tidewatch.llm.filter_audit import audit_orders, failed_filters, filter_interactions

FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_failures(rows):
    """The letters that each (doc_id, text) fails, straight from the rules."""
    found = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in rows),
        }
        found.append("".join(letter for letter, failed in fails.items() if failed))
    return found


def plain_audit(docs, letters="ABCDE"):
    """Play every order on the documents (part, failed letters, good, toxic)."""
    found = {}
    for part in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == part]
        shapley = Counter()
        for order in permutations(letters):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[letter] += len(gone)
                failing = [d for d in mine if letter in d[1]]
                only = sum(d[1] == letter for d in mine)
                found[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), only, sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (name, order, step), figures in found.items():
            if name == part:
                figures.append(shapley[order[step - 1]])
    return found


def figures(df):
    return {(r.part, r.filter_order, r.step): [r[c] for c in FIGURES] for r in df.collect()}


def texts():
    long = prose(1, 260)
    return [None, "", long, long, long + " #", "WORD " * 300, "word " * 199, "word " * 200, long.upper(), prose(2, 199), prose(2, 200), "", "a b " * 210, long]


def test_bits_equal_the_rules(spark):
    rows = list(enumerate(texts()))
    docs = documents(spark, texts(), clashing=True)
    docs = docs.unionByName(docs.where("doc_id in (0, 3)"))  # repeated rows
    nameless = docs.where("doc_id = 2").selectExpr("cast(null as long) as doc_id", *docs.columns[1:])
    found = sorted((r.doc_id is None, r.doc_id or 0, r.failed) for r in failed_filters(docs.unionByName(nameless)).collect())
    rows += [rows[0], rows[3], (None, texts()[2])]
    bits = [sum(1 << "ABCDE".index(c) for c in fails) for fails in plain_failures(rows)]
    assert found == sorted((i is None, i or 0, b) for (i, _), b in zip(rows, bits))


def test_every_order_equals_playing_it_on_documents(spark, scratch):
    docs = documents(spark, texts()).selectExpr("doc_id", "text", "nullif(source, 's1') as lang")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 12)] + [(5, None, None), (None, 1, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    marks = {i: (q, t) for i, q, t in labels[:12]}
    parts = {r.doc_id: r.lang or "" for r in docs.collect()}
    plain = [(parts[i], fails, *marks.get(i, (0, 0))) for i, fails in enumerate(plain_failures(list(enumerate(texts()))))]
    found = figures(filter_interactions(spark, scratch))
    assert len(found) == 600 * len(set(parts.values()))
    assert found == plain_audit(plain)


def test_other_filters_and_no_documents(spark):
    schema = "part string, failed int, documents long, good long, toxic long"
    cells = spark.createDataFrame([("x", 0, 3, 1, 0), ("x", 1, 2, 0, 1), ("x", 3, 4, 1, 1)], schema)
    docs = [("x", "", i == 0, 0) for i in range(3)] + [("x", "P", 0, i == 0) for i in range(2)] + [("x", "PQ", i == 0, i == 0) for i in range(4)]
    assert figures(audit_orders(cells, "PQ")) == plain_audit(docs, "PQ")
    assert audit_orders(cells.limit(0)).count() == 0
