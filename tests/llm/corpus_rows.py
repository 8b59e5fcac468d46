"""Small corpora for the tests. All texts, names and credentials are made up."""

import random

#: Names that the operators use inside, so that clashes would show.
CLASHING = "id long, version long, line string, hash long, row string, found string, rate double, place int, features string, fingerprint string, count int, steps int"
_EXTRA = (1, 2, "l", 3, "r", "f", 0.5, 4, "x", "p", 5, 6)


def prose(seed: int, words: int) -> str:
    """Random words with some lines, the same for each seed."""
    draw = random.Random(seed)
    parts = ["".join(draw.choices("abcdefghilmnorstuéß", k=draw.randint(1, 9))) for _ in range(words)]
    return "".join(w + draw.choice("      \n") for w in parts)


def documents(spark, texts, first=0, clashing=False):
    """A documents table with one row per text; ids count up from ``first``."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts, first)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    if clashing:
        return spark.createDataFrame([r + _EXTRA for r in rows], f"{schema}, {CLASHING}")
    return spark.createDataFrame(rows, schema)


def found(df, key="doc_id"):
    """Result rows by id."""
    return {row[key]: row for row in df.collect()}
