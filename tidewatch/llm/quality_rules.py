"""Quality rules: keep or reject documents by boosted trees over text statistics.

Two plain rules reject very short and very repetitive texts. The rest is judged
by gradient-boosted trees that learned from labelled documents. More symbols,
repeated lines or repeated passages can only lower a document's score.

Null and empty texts have no words and are rejected. Repeated rows get equal
results. Without usable labels the trees accept everything that the plain rules
do. Extra columns of ``documents`` are kept by ``keep_documents`` and otherwise
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.boosting import Forest, fit_forest
from tidewatch.llm.staging import table
from tidewatch.llm.text_stats import COUNTS, FEATURES, describe_texts, with_features

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A document passes if the chance that it is good is at least this.
PASS_SCORE = 0.5
#: The trees learn from about so many labelled documents at most.
TRAINING_ROWS = 20_000
#: Features that may only lower the score as they grow.
FALLING = ("symbols_per_word", "repeated_line_share", "repeated_window_share", "echoed_word_share")


def labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled ids at most, chosen by a hash of the id."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Fit the trees on the statistics of a bounded sample of labelled documents."""
    chosen = docs.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, rows)), "doc_id")
    known = with_features(chosen.select("label", "text")).toPandas()
    x = np.array(known["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_forest(x, known["label"].to_numpy(float), np.array([-1 if f in FALLING else 0 for f in FEATURES]))


def judge(texts: pa.Array, forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its counts, whether the plain rules reject it, the trees' score,
    and whether it is kept."""
    counts, features = describe_texts(texts)
    n, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
    score = forest.probability(features)
    return counts, failed, score, ~failed & (score >= PASS_SCORE)


def apply_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed (by the plain rules),
    score (of the trees) and kept."""

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *rest = judge(batch.column("text"), forest)
            columns = [batch.column("doc_id"), *map(pa.array, [*counts.T, *rest])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(verdicts, schema)


def keep_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules accept."""

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        return pa.array(judge(texts, forest)[-1])

    return docs.where(accepted("text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder's ``documents`` by its ``labels``."""
    docs = table(spark, folder, "documents")
    return apply_rules(docs, learn_rules(docs, table(spark, folder, "labels")))
