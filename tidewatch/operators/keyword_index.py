"""Finding the keywords of a large table in many texts.

A condition per keyword, as in :mod:`tidewatch.functions.keywords`, suits a few
dozen. Here the keywords stay a table. Each one is indexed under its rarest piece:
a whole word if only whole words count, else three neighbouring characters. Texts
and keywords meet by joining on pieces, and only then is a text searched for the
keyword. Rare pieces keep those candidates few, and a keyword with a piece that no
text has is never looked for.

Keywords are lower-cased, and null ones left out. So are empty ones, and ones
without a letter or digit if only whole words count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.keywords import WORD_CHAR, joined_lower
from tidewatch.sources import warehouse as W

#: Characters in a piece where keywords may stand within words.
GRAM = 3


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{WORD_CHAR}]+"), F.lit(0)))


def _grams(text: str, size: int) -> Column:
    """All runs of ``size`` characters, found by looking ahead from every place."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * size}))"), F.lit(1)))


def _holds(text: Column, keyword: Column, whole_word: bool) -> Column:
    if not whole_word:
        return F.contains(text, keyword)
    quoted = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.rlike(text, F.concat(F.lit(f"(?<![{WORD_CHAR}])"), quoted, F.lit(f"(?![{WORD_CHAR}])")))


def keyword_hits(texts: DataFrame, keywords: DataFrame, whole_word: bool = False) -> DataFrame:
    """Rows (text_id, keyword), once for each keyword that a text holds.

    ``texts`` has one row (text_id, text) per text, in lower case; ``keywords`` has
    a column ``keyword``.
    """
    listed = keywords.select(F.lower("keyword").alias("keyword")).where("keyword is not null").distinct()
    if whole_word:
        listed, found = listed.withColumn("pieces", _words("keyword")), _words("text")
    else:
        size = F.least(F.length("keyword"), F.lit(GRAM))
        by_size = F.when(size == GRAM, _grams("keyword", GRAM)).when(size > 0, F.array("keyword")).otherwise(F.array())
        sizes = [r[0] for r in listed.select(size).distinct().collect()]  # three at most
        listed, found = listed.withColumn("pieces", by_size), F.concat(*(_grams("text", n) for n in sizes if n), F.array().cast("array<string>"))
    parts = W.stored(listed.select("keyword", F.explode("pieces").alias("piece")), "keyword-pieces")
    in_texts = texts.select("text_id", F.explode(found).alias("piece")).join(parts.select("piece").distinct(), "piece", "left_semi")
    in_texts = W.stored(in_texts, "text-pieces")
    counts = parts.join(in_texts.groupBy("piece").agg(F.count("*").alias("texts")), "piece", "left")
    rarest = counts.groupBy("keyword").agg(F.min_by("piece", F.struct("texts", "piece")).alias("piece"), F.bool_and(F.col("texts").isNotNull()).alias("possible"))
    index = W.stored(rarest.where("possible").select("keyword", "piece"), "keyword-index")
    met = in_texts.join(index, "piece")
    sure = met.where("keyword = piece").select("text_id", "keyword")
    searched = met.where("keyword != piece").select("text_id", "keyword").join(texts, "text_id")
    return sure.unionByName(searched.where(_holds(F.col("text"), F.col("keyword"), whole_word)).select("text_id", "keyword"))


def distinct_texts(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` with a ``text_id``, and the table (text_id, text) of its different
    texts: the columns in lower case, joined by blanks, NULL as empty. Daily
    snapshots repeat most texts, and each is searched once."""
    text = joined_lower(columns)
    marked = df.withColumn("text_id", F.unhex(F.md5(text.cast("binary"))))
    return marked, marked.groupBy("text_id").agg(F.first(text).alias("text"))


def flag_by_table(df: DataFrame, columns: Sequence[str], keywords: DataFrame, whole_word: bool = False, out: str = "ai_related") -> DataFrame:
    """``df`` with a flag for rows whose text holds any keyword of the table; the
    same flags as :func:`tidewatch.functions.keywords.keyword_flag` gives."""
    marked, texts = distinct_texts(df, columns)
    hits = keyword_hits(texts, keywords, whole_word).select("text_id").distinct().withColumn(out, F.lit(True))
    flagged = marked.drop(out).join(hits, "text_id", "left").drop("text_id")
    return flagged.withColumn(out, F.coalesce(out, F.lit(False)))
