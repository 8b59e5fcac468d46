"""Lexicon-based sentiment polarity in [-1, 1].

Text is lower-cased and split into tokens: maximal runs of Unicode letters,
decimal digits and apostrophes. Every token that is a lexicon word of kind
'word' contributes its polarity, times the intensity of an intensifier token
right before it, times the negation factor (-0.5 in the standard lexicon) when
the token before the word (or before its intensifier) is a negation. The score
is the mean of the contributions clamped to [-1, 1], and 0.0 when nothing
matches.

A small lexicon is embedded in the expression as a hash-bucketed array: each
token costs one hash, one array access and a compare within a bucket of two or
three entries, entirely inside the JVM. A literal map would scan all of its
entries for every token. Planning grows with the literal, so a lexicon of any
other size stays a table and is joined to the tokens (:func:`score_by_join`),
with the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.keywords import joined_lower

TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"
MAX_INLINE_LEXICON = 1000


# Scores are averaged as decimals with this many places: the sum is then exact,
# so a mean does not depend on the order (partitioning) rows are added in.
SCORE_DECIMAL = "decimal(20,12)"


def mean_score(col: Column) -> Column:
    """Order-independent mean of sentiment scores, as a double."""
    return F.avg(col.cast(SCORE_DECIMAL)).cast("double")


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Rows (word, kind, v) of a lexicon table: ``v`` is a word's polarity, or the
    intensity of an intensifier or negation."""
    value = F.when(F.col("kind") == "word", F.col("polarity")).otherwise(F.col("intensity"))
    known = F.col("word").isNotNull() & F.col("kind").isin("word", "intensifier", "negation")
    return lexicon.where(known & value.isNotNull()).select(F.lower("word").alias("word"), "kind", value.alias("v"))


class Lexicon:
    """A word list of (word, kind, value) ready to embed in expressions.

    ``kind`` is 'word' (value = polarity), 'intensifier' or 'negation'
    (value = intensity multiplier).
    """

    def __init__(self, entries: Sequence[tuple[str, str, float]], hashes: Sequence[int] | None = None):
        self.entries = [(w.lower(), k, float(v)) for w, k, v in entries]
        self.hashes = list(hashes) if hashes is not None else None
        self.buckets = max(16, 1 << (max(1, len(self.entries)) * 4 - 1).bit_length())
        self._table: Column | None = None

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_entries: int = MAX_INLINE_LEXICON) -> "Lexicon | DataFrame":
        """The lexicon table (word, polarity, intensity, kind) in the form that
        scores fastest: embedded up to ``max_entries`` rows, else the table itself."""
        rows = lexicon_entries(lexicon).withColumn("h", F.xxhash64("word")).limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            return lexicon
        return cls([(r.word, r.kind, r.v) for r in rows], [r.h for r in rows])

    def _bucket_literal(self, spark) -> Column:
        if self._table is None:
            self._table = self._build_table(spark)
        return self._table

    def _build_table(self, spark) -> Column:
        # Bucket numbers come from Spark's own xxhash64, so that they agree with
        # the hash evaluated on executors. The table is written as one SQL literal
        # expression, parsed once.
        if self.hashes is None:
            words = spark.createDataFrame([(w,) for w, _, _ in self.entries] or [("",)], "w string")
            by_word = {r.w: r.h for r in words.select("w", F.xxhash64("w").alias("h")).collect()}
            self.hashes = [by_word[w] for w, _, _ in self.entries]
        table: list[list[tuple[str, str, float]]] = [[] for _ in range(self.buckets)]
        for entry, h in zip(self.entries, self.hashes):
            table[h % self.buckets].append(entry)

        def quote(text: str) -> str:
            return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

        def entry_sql(w: str, k: str, v: float) -> str:
            return f"named_struct('w', {quote(w)}, 'k', {quote(k)}, 'v', CAST({v!r} AS DOUBLE))"

        empty = "CAST(array() AS ARRAY<STRUCT<w: STRING, k: STRING, v: DOUBLE>>)"
        buckets = [f"array({', '.join(entry_sql(*e) for e in b)})" if b else empty for b in table]
        return F.expr(f"array({', '.join(buckets)})")

    def lookups(self, text: Column, spark=None) -> Column:
        """For each token of ``text`` (already lower-cased) its lexicon entry
        ``struct(w, k, v)``, or NULL."""
        from pyspark.sql import SparkSession

        table = self._bucket_literal(spark or SparkSession.getActiveSession())
        n = self.buckets

        def lookup(tok: Column) -> Column:
            bucket = F.element_at(table, (F.pmod(F.xxhash64(tok), F.lit(n)) + 1).cast("int"))
            return F.try_element_at(F.filter(bucket, lambda e: e["w"] == tok), F.lit(1))

        return F.transform(tokens(text), lookup)


def score_lookups(found: Column) -> Column:
    """Sentiment from the per-token lexicon entries (see :meth:`Lexicon.lookups`).

    ``found`` must be a column reference: it is read once per token position.
    """

    def kind_at(i: Column) -> Column:
        return F.when(i >= 0, F.try_element_at(found, i + 1)["k"])

    def value_at(i: Column) -> Column:
        return F.when(i >= 0, F.try_element_at(found, i + 1)["v"])

    def contribution(e: Column, i: Column) -> Column:
        boosted = kind_at(i - 1) == "intensifier"
        intensity = F.when(boosted, value_at(i - 1)).otherwise(F.lit(1.0))
        j = F.when(boosted, i - 2).otherwise(i - 1)
        negation = F.when(kind_at(j) == "negation", value_at(j)).otherwise(F.lit(1.0))
        return F.when(e["k"] == "word", e["v"] * intensity * negation)

    parts = F.filter(F.transform(found, contribution), lambda x: x.isNotNull())
    total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / F.size(parts)
    return F.when(F.size(parts) == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), mean)))


def with_sentiment(df: DataFrame, lexicon: DataFrame | Lexicon, out: str = "sentiment_score",
                   cols: Sequence[str] = ("title", "selftext"), only_where: Column | None = None) -> DataFrame:
    """Add the sentiment score of the joined text columns.

    With ``only_where`` the text is scored only on rows meeting the condition and
    the score is NULL elsewhere, which saves the tokenising where a job ignores it.
    """
    lex = lexicon if isinstance(lexicon, Lexicon) else Lexicon.from_table(lexicon)
    if not isinstance(lex, Lexicon):
        return score_by_join(df, lex, out, cols, only_where)
    found = "_lexicon_hits"
    hits = lex.lookups(joined_lower(list(cols)), df.sparkSession)
    score = score_lookups(F.col(found))
    if only_where is not None:
        hits = F.when(only_where, hits)
        score = F.when(F.col(found).isNotNull(), score)
    return df.withColumn(found, hits).withColumn(out, score).drop(found)


def score_by_join(df: DataFrame, lexicon: DataFrame, out: str = "sentiment_score",
                  cols: Sequence[str] = ("title", "selftext"), only_where: Column | None = None) -> DataFrame:
    """The same score with the lexicon as a table of any size.

    Equal texts are scored once, under two hashes of the text, which stay the same
    when a task is run again. Tokens meet the lexicon in a plain join of two
    shuffles, so Spark may broadcast a small lexicon and split frequent words.
    """
    text = joined_lower(list(cols))
    key = ["_text_hash", "_text_check"]
    hashes = {key[0]: F.xxhash64(text), key[1]: F.xxhash64(F.lit(1), text)}
    wanted = df if only_where is None else df.where(only_where)
    texts = wanted.select(*(h.alias(k) for k, h in hashes.items()), text.alias("text")).dropDuplicates(key)
    toks = texts.select(*key, F.posexplode(tokens(F.col("text"))).alias("pos", "word"))
    hits = toks.join(lexicon_entries(lexicon), "word").select(*key, "pos", "kind", "v")
    order = Window.partitionBy(*key).orderBy("pos")
    hits = hits.withColumn("p1", F.lag(F.struct("pos", "kind", "v"), 1).over(order)).withColumn(
        "p2", F.lag(F.struct("pos", "kind", "v"), 2).over(order))

    def stands(entry: str, back: int, kind: str) -> Column:
        return F.coalesce((F.col(f"{entry}.pos") == F.col("pos") - back) & (F.col(f"{entry}.kind") == kind), F.lit(False))

    boosted = stands("p1", 1, "intensifier")
    intensity = F.when(boosted, F.col("p1.v")).otherwise(F.lit(1.0))
    negation = F.when(boosted & stands("p2", 2, "negation"), F.col("p2.v")).when(
        stands("p1", 1, "negation"), F.col("p1.v")).otherwise(F.lit(1.0))
    words = hits.where(F.col("kind") == "word").withColumn("part", F.col("v") * intensity * negation)
    # summed in text order, as the embedded lexicon does, so that scores are equal to the last digit
    parts = F.sort_array(F.collect_list(F.struct("pos", "part")))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x["part"])
    scores = words.groupBy(*key).agg((total / F.size(parts)).alias("_mean"))
    score = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.coalesce("_mean", F.lit(0.0))))
    if only_where is not None:
        score = F.when(only_where, score)
    return df.withColumns(hashes).join(scores, key, "left").withColumn(out, score).drop(*key, "_mean")
