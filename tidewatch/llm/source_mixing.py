"""Mix sources to target weights by Poisson replication.

A source's rate is its share of text in the target over its share in the corpus.
Each document is repeated a Poisson-distributed number of times whose mean is
that rate: a hash of the id picks a point of the inverted distribution, so a
rerun gives the same counts. All copies are then shuffled into a random order.

A null source is a source of its own. Rows without an id draw by their text.
Repeated rows are repeated equally often. Null and empty texts count as one
character. Extra columns are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved, table

#: Without given weights, a source weighs its text to this power: large sources
#: shrink and small ones grow.
FLATTENING = 0.7
SEED = 11


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The inverted distribution: a smallest count, and the chances of at most
    that count, one more, and so on, as far as double precision tells them apart."""
    low = max(0, int(rate - 10 * np.sqrt(rate)) - 10)
    high = int(rate + 10 * np.sqrt(rate)) + 20
    logs = np.log(np.arange(1, high + 1))
    counts = np.arange(high + 1)
    chances = np.exp(counts * np.log(rate) - rate - np.concatenate([[0], np.cumsum(logs)])) if rate > 0 else (counts == 0) * 1.0
    return low, np.minimum(np.cumsum(chances)[low:], 1).tolist()


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, flattening: float = FLATTENING) -> DataFrame:
    """Rows (source, rate). Sources that ``weights`` leaves out get rate 0."""
    size = F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).cast("double").alias("size")
    sizes = saved(docs.groupBy("source").agg(size), "source-sizes")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    scale = F.lit((size or 0.0) / (weight or 1.0))
    return weighed.select("source", (F.col("weight") / F.col("size") * scale).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated or left out by its source's rate, in a
    random order that is the same for each run."""

    @F.pandas_udf("low int, chances array<double>")
    def invert(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(rate) for rate in rates], columns=["low", "chances"])

    steps = saved(source_rates(docs, weights).select(F.col("source").alias("name"), invert("rate").alias("steps")), "source-steps")
    unit = lambda *of: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))
    drawn = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"))
    drawn = drawn.join(steps, F.col("of").eqNullSafe(F.col("name"))).withColumn("draw", unit("id"))
    count = F.col("steps.low") + F.size(F.filter("steps.chances", lambda c: c <= F.col("draw")))
    copies = drawn.select("row", "id", count.alias("count")).where("count > 0")
    copies = copies.select("row", "id", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "id", "copy")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.withColumn("place", place).repartition(parts, "place").sortWithinPartitions("place").select("row.*")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents, mixed so that no source dominates."""
    return mix_sources(table(spark, folder, "documents"))
