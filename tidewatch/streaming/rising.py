"""Rising posts: how fast scores grow from one sighting to the next, as pages land.

Two streams follow each other. The first parses landed pages once, quarantines what
it can't use and appends a narrow row per sighting of a post. The second keeps the
sightings of each post as its state and writes, after every micro-batch, the rows
that it changed. A late page changes the sighting after it too, so that one is
written again; of several rows for a sighting the newest counts.

A sighting that comes again changes nothing, and a retried micro-batch writes the
same rows under the same number. So the result doesn't depend on the order in which
pages land, on the micro-batches, or on stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.functions.keywords import post_flag
from tidewatch.sources import pages as P
from tidewatch.sources import warehouse as W
from tidewatch.streaming.ingest import landing_stream, save_rejects

SIGHTING = "id string, fetched_at timestamp_ntz, page_id long, record_index int, score int, ai_related boolean"
CHANGE = "id string, fetched_at timestamp_ntz, score int, ai_related boolean, previous_at timestamp_ntz, previous_score int"
_STATE = "seen array<struct<at:long,page_id:long,record_index:int,score:int,ai_related:boolean>>"


def sightings(good: DataFrame) -> DataFrame:
    """Accepted page records as sightings of posts."""
    rows = good.where("id is not null and score is not null and fetched_at is not null")
    return rows.select("id", "fetched_at", "page_id", "record_index", "score", post_flag().alias("ai_related"))


def _changes(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new sightings of one post into its state; yield those whose row changed."""
    seen = {row[0]: tuple(row) for row in (state.get[0] if state.exists else [])}
    changed = set()
    for batch in batches:
        times = batch["fetched_at"].astype("datetime64[us]").astype("int64")
        for row in zip(times.tolist(), *(batch[c].tolist() for c in ("page_id", "record_index", "score", "ai_related"))):
            if row[0] not in seen or row[1:3] > seen[row[0]][1:3]:
                seen[row[0]] = row
                changed.add(row[0])
    if not changed:
        return
    ordered = [seen[at] for at in sorted(seen)]
    state.update((ordered,))
    found = [(now, before) for now, before in zip(ordered, [None, *ordered]) if now[0] in changed or (before and before[0] in changed)]
    at = lambda values: pd.Series(pd.to_datetime(values, unit="us"), dtype="datetime64[us]")
    yield pd.DataFrame({
        "id": key[0],
        "fetched_at": at([now[0] for now, _ in found]),
        "score": [now[3] for now, _ in found],
        "ai_related": [now[4] for now, _ in found],
        "previous_at": at([before and before[0] for _, before in found]),
        "previous_score": pd.array([before and before[3] for _, before in found], dtype="Int32"),
    })


def _run(stream: DataFrame, write, checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def follow_scores(spark: SparkSession, landing: str, store: str, schema, max_files_per_trigger: int | None = 1000,
                  file_glob: str | None = None) -> DataFrame:
    """Process the pages that landed since the last run with the same ``store``, and
    return every rise known so far (see :func:`rises`)."""
    def parse(batch: DataFrame, batch_id: int) -> None:
        checked = P.check_pages(P.distinct_pages(batch), P.POST_FORMAT).persist()
        try:
            good, rejects = P.parse_checked(checked, P.POST_FORMAT)
            save_rejects(spark, rejects, f"{store}/quarantine", batch_id)
            W.append_rows(sightings(good), f"{store}/sightings")
        finally:
            checked.unpersist()

    def write(batch: DataFrame, batch_id: int) -> None:
        W.append_rows(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"{store}/changes")

    _run(landing_stream(spark, landing, schema, max_files_per_trigger, file_glob), parse, f"{store}/_checkpoints/pages")
    if not W.path_exists(spark, f"{store}/sightings"):
        return rises(spark.createDataFrame([], f"{CHANGE}, batch long"))
    seen = landing_stream(spark, f"{store}/sightings", SIGHTING, max_files_per_trigger)
    changes = seen.groupBy("id").applyInPandasWithState(_changes, CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout)
    _run(changes, write, f"{store}/_checkpoints/sightings")
    return rises(spark.read.schema(f"{CHANGE}, batch long").parquet(f"{store}/changes"))


def rises(changes: DataFrame) -> DataFrame:
    """One row per AI-related sighting of a post after its first: the score, the
    sighting before it, and what the post gained since, in all and per hour."""
    newest = F.max_by(F.struct("score", "ai_related", "previous_at", "previous_score"), "batch").alias("row")
    latest = changes.groupBy("id", "fetched_at").agg(newest).select("id", "fetched_at", "row.*")
    gain = F.col("score").cast("long") - F.col("previous_score")
    hours = F.timestamp_diff("MICROSECOND", F.col("previous_at"), F.col("fetched_at")) / F.lit(3.6e9)
    return latest.where("ai_related and previous_at is not null").select(
        "id", "fetched_at", "score", "previous_at", "previous_score", gain.alias("gain"), (gain / hours).alias("gain_per_hour"))
