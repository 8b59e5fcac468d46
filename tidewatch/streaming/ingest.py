"""Incremental ingest: a landing folder read as a stream, upserted per micro-batch.

Structured Streaming tracks which landed files were processed in a durable
checkpoint; each micro-batch is parsed, its rejects are written to the
quarantine under the batch id, and its accepted records are upserted into the
snapshot table. The upsert merges by landing order (see
:mod:`tidewatch.sources.snapshots`), so a micro-batch that is retried after a
failure, pages that land late, and any split into micro-batches leave the same
table as one batch load of everything.

Pages that were landed before are dropped ahead of the merge. The stream keeps the
ids of all pages that arrived within ``REMEMBER`` in its checkpoint. Time counts
from a page's arrival here, so a page is never too late, however old it is. A page
replayed after that time is merged again, which changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import Lexicon
from tidewatch.plans import loads as L
from tidewatch.sources import pages as P
from tidewatch.sources import snapshots as SN
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

#: How long after its arrival a page is recognised when it lands again.
REMEMBER = "30 days"


def landing_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of a landing table, and their name there. Spark
    streams folders only, so a table of one file is picked out of the folder around it."""
    path = T.table_path(folder, name)
    return (path, None) if W.is_folder(spark, path) else (folder, f"{name}.parquet")


def landing_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Landed page files under ``landing`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing)


def first_landings(stream: DataFrame, remember: str = REMEMBER) -> DataFrame:
    """The pages of a landing stream without those that landed before."""
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
    return arrived.dropDuplicatesWithinWatermark(["page_id"]).drop("_arrived")


def save_rejects(spark: SparkSession, rejects: DataFrame, quarantine_dir: str, batch_id: int) -> None:
    """Quarantine what a micro-batch rejected. Keyed by batch id: a retried
    micro-batch whose rejects were already saved does not save them again; an
    unfinished attempt is left aside."""
    done = [d for d in W.list_dirs(spark, f"{quarantine_dir}/batch={batch_id}")
            if W.path_exists(spark, f"{d}/_SUCCESS")]
    if not done:
        rejects.write.mode("errorifexists").parquet(
            f"{quarantine_dir}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def micro_batch_writer(spark: SparkSession, source: str, table: str, quarantine_dir: str,
                       lexicon: Lexicon | DataFrame | None):
    """The foreachBatch function: quarantine rejects, then upsert accepted records.
    A batch holds each page once."""
    spec = SN.POSTS if source == "posts" else SN.REPOS if source == "repos" else SN.COINS

    def write(batch: DataFrame, batch_id: int) -> None:
        fmt = P.FORMATS[source]
        # Computing a batch also saves which pages have landed. Rejects and records both
        # need its pages; if two executors computed them at once, each would save its own
        # copy over the other's, and the stream could not read it again.
        with W.written_once(spark, batch, table) as pages:
            checked = P.check_pages(pages, fmt).persist()  # bodies parsed once per micro-batch
            try:
                good, rejects = P.parse_checked(checked, fmt)
                save_rejects(spark, rejects, quarantine_dir, batch_id)
                SN.upsert(spark, table, L.records_batch(good, source, lexicon), spec)
            finally:
                checked.unpersist()

    return write


def incremental_ingest(spark: SparkSession, landing: str, source: str, table: str, checkpoint: str,
                       quarantine_dir: str, lexicon: Lexicon | DataFrame | None = None,
                       max_files_per_trigger: int | None = 1000, file_glob: str | None = None,
                       schema=None, remember: str = REMEMBER) -> None:
    """Process every landed file not yet recorded in ``checkpoint`` and stop.

    Micro-batches hold at most ``max_files_per_trigger`` files, so a large
    backlog is merged in bounded steps. Run it on a schedule (or in a loop) to
    keep the table current; stopping it at any point and starting it again
    resumes from the checkpoint. Pages that landed before within ``remember`` are
    left out.
    """
    if schema is None:
        schema = (spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read).parquet(
            landing).schema
    stream = landing_stream(spark, landing, schema, max_files_per_trigger, file_glob)
    query = (
        first_landings(stream, remember).writeStream.foreachBatch(micro_batch_writer(spark, source, table, quarantine_dir, lexicon))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    W.repair(spark, table, SN.PARTITION)
