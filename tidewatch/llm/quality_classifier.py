"""Quality classifier: kernel ridge scores from random Fourier features.

Random cosines of the standardised text statistics approximate a Gaussian
kernel. Partitions of labelled rows sum their part of the normal equations, the
driver solves the summed system, and isotonic regression on other labelled rows
turns ridge scores into probabilities.

Rows with a null label, and labels of absent documents, teach nothing. Null and
empty texts are scored like any other. Without labels of both kinds every score
is the share of label 1, or 0.5 without any label. Repeated rows get equal
scores; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved, table
from tidewatch.llm.text_stats import FEATURES, with_features

COSINES = 256
#: Width of the kernel in standard deviations, and the ridge penalty.
WIDTH = 4.0
PENALTY = 1e-2
#: Labelled rows are summed in so many parts, whatever their number.
PARTS = 16
#: Ridge scores are calibrated in so many steps.
STEPS = 2_000


@dataclass(frozen=True)
class Scorer:
    """What scoring needs: scaling, cosines, weights and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.deviation, -8, 8)
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(z @ self.waves + self.shifts)
        return np.column_stack([waves, np.ones(len(x))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(x) @ self.weights, -0.5, 1.5)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(x), self.knots, self.levels)


def isotonic(total: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """The non-decreasing levels that fit ``hits / total`` best, by pooling
    neighbours that are out of order. Every total is above 0."""
    pools: list[list[float]] = []
    for n, k in zip(total, hits):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([k / n for n, k, _ in pools], [int(m) for _, _, m in pools])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))


def _normal_equations(known: DataFrame, scorer: Scorer) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over the rows (label, features), summed within each part."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            z = scorer.cosines(_matrix(batch))
            gram += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()])], ["gram"])

    parts = known.repartition(PARTS).mapInArrow(part, "gram binary").collect()
    total = sum(np.frombuffer(row.gram).reshape(COSINES + 1, COSINES + 2) for row in parts)
    return total[:, :-1], total[:, -1]


def _calibration(known: DataFrame, scorer: Scorer) -> tuple[np.ndarray, np.ndarray]:
    """Knots and levels of the curve from ridge scores to shares of label 1."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.floor((scorer.ridge(_matrix(batch)) + 0.5) / 2 * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    counted = known.mapInArrow(steps, "step long, label double").groupBy("step").agg(F.count("*"), F.sum("label"))
    step, total, hits = np.array(sorted(map(tuple, counted.collect())), float).reshape(-1, 3).T
    # a good and a bad row more in each pool keep levels off 0 and 1; the small
    # slope keeps the ridge's order within a pool
    knots = (step + 0.5) / STEPS * 2 - 0.5
    levels = isotonic(total, hits)
    return knots, np.clip(0.998 * levels + 0.002 * (knots + 0.5) / 2, 0, 1)


def learn_scorer(known: DataFrame, calibrating: Column, seed: int = 7) -> Scorer:
    """Fit on rows (doc_id, label, features); those where ``calibrating`` holds
    shape the calibration curve, the others the ridge weights."""
    moments = known.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x"))
    found = {i: (m, s) for i, m, s in moments.collect()}
    mean, deviation = np.array([found.get(i, (0.0, 1.0)) for i in range(len(FEATURES))]).T
    random = np.random.default_rng(seed)
    scorer = Scorer(
        mean,
        np.where(deviation > 1e-9, deviation, 1.0),
        random.normal(0, 1 / WIDTH, (len(FEATURES), COSINES)),
        random.uniform(0, 2 * np.pi, COSINES),
        np.zeros(COSINES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    rows, hits = known.agg(F.count("*"), F.sum("label")).first()
    if not hits or hits == rows:
        return Scorer(**{**vars(scorer), "levels": np.array([hits / rows if rows else 0.5])})
    gram, target = _normal_equations(known.where(~calibrating), scorer)
    weights = np.linalg.solve(gram + PENALTY * np.eye(len(gram)), target)
    scorer = Scorer(**{**vars(scorer), "weights": weights})
    curve = known.where(calibrating)
    knots, levels = _calibration(known if curve.isEmpty() else curve, scorer)
    return Scorer(**{**vars(scorer), "knots": knots, "levels": levels})


def score_features(stats: DataFrame, scorer: Scorer) -> DataFrame:
    """``stats`` with the column ``features`` replaced by ``score``."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(scorer.probability(features.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return stats.withColumn("score", score("features")).drop("features")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of them, by a checksum of the id, is held
    out from learning, so that its labels can measure the scores."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    stats = saved(with_features(docs), "quality-features")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = table(spark, folder, "labels").where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = saved(stats.join(labels, "doc_id").where(fold != 1), "quality-labelled")
    scorer = learn_scorer(known, calibrating=(fold == 0) & (F.xxhash64("doc_id") % 2 == 0))
    held_out = F.coalesce(fold == 1, F.lit(False)).alias("held_out")
    scored = score_features(stats, scorer)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
