import re

from corpus_rows import documents, found

from tidewatch.llm.line_dedup import drop_repeated_lines, repeated_lines

SHARED = "this line stands in many texts"
TEXTS = [
    f"{SHARED}\nfirst of its own\n{SHARED}",
    None,
    "",
    f"\t{SHARED.upper()} \nshort\n\nshort",
    f"short\nÉtait une Ligne Assez longue\n{SHARED}\x0b\r",
    "était une ligne assez longue\nÉtait une ligne assez longue",
    "\n\n",
    f"{SHARED} \nlast",
    "ten chars!\nnine char",
    "TEN CHARS!\nnine char",
    *(f"{SHARED}\nnumber {i} has this one" for i in range(30)),
    "\n".join(f"{SHARED}\nline number {i}" for i in range(3000)),
]


def expected(rows):
    """Plain version: rows (id, text) to the text that is left."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(fold)
    first = {}
    for i, text in sorted((i, t or "") for i, t in rows if i is not None):
        for line in text.split("\n"):
            first.setdefault(key(line), i)
    stays = lambda i, line: i is None or len(key(line)) < 10 or first[key(line)] == i
    return [(i, "\n".join(line for line in (t or "").split("\n") if stays(i, line))) for i, t in rows]


def test_lines_stay_in_the_first_document(spark):
    docs = documents(spark, TEXTS, clashing=True)
    done = drop_repeated_lines(docs, batches=5)
    assert done.columns == docs.columns
    rows = found(done)
    assert {i: r.text for i, r in rows.items()} == dict(expected(list(enumerate(TEXTS))))
    assert rows[0].hash == 3 and rows[0].row == "r"


def test_missing_and_shared_ids(spark):
    rows = [(None, SHARED), (3, SHARED), (3, f"other line of three\n{SHARED}"), (5, f"{SHARED}\nother line of three"), (5, f"{SHARED}\nother line of three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    done = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert done == sorted(expected(rows), key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_dropped_lines_of_equal_rows_are_kept_once(spark):
    docs = spark.createDataFrame([(1, SHARED), *[(2, f"{SHARED}\n{SHARED}")] * 6], "doc_id long, text string")
    assert [sorted(r.dropped) for r in repeated_lines(docs).collect()] == [[0, 1]]
