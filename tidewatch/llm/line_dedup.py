"""Line deduplication against levelled, sorted runs of line hashes.

Documents are taken in batches by rising id. A batch finds the lines that no run
has yet by merge anti-joins and stores their hashes as a run of its own. When a
level is full, its runs are merged into one run of the next level, so a batch
never meets more than a few runs a level. Runs are bucketed and sorted by hash;
a batch shuffles its own lines and not what was stored before.

A line is compared without white space at its ends and without regard to the
case of A-Z. A long enough line that several documents hold stays in the one
with the smallest id, as often as it stands there, and goes from the others.

A null text counts as one empty line. Rows without an id stay whole and do not
affect others. Rows that share an id count as one document. Extra columns are
kept, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved, table
from tidewatch.session import work_dir

LEAST_CHARS = 10
BATCHES = 4
#: So many runs of a level are merged into one of the next.
FAN_OUT = 2

_SPACES = " \t\n\x0b\x0c\r"
_KEY = ["hash", "check"]


class LineRuns:
    """The hashes of all lines that earlier batches brought."""

    def __init__(self, spark: SparkSession, fan_out: int = FAN_OUT):
        self.spark, self.fan_out = spark, fan_out
        self.levels: list[list[str]] = []

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        for name in (run for level in self.levels for run in level):
            lines = lines.join(self.spark.table(name).select(_KEY).hint("merge"), _KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> DataFrame:
        """Store ``lines`` as a run, and return the stored rows. Full levels are
        merged first."""
        for depth in range(len(self.levels)):
            if len(self.levels[depth]) >= self.fan_out:
                merged = self.spark.table(self.levels[depth][0]).select(_KEY)
                for name in self.levels[depth][1:]:
                    merged = merged.union(self.spark.table(name).select(_KEY))
                self._put(depth + 1, self._store(merged))
                self._forget(self.levels[depth])
                self.levels[depth] = []
        run = self._store(lines)
        self._put(0, run)
        return self.spark.table(run)

    def close(self) -> None:
        """Forget the runs' names; stored rows stay readable."""
        for level in self.levels:
            self._forget(level)
        self.levels = []

    def _put(self, depth: int, run: str) -> None:
        while len(self.levels) <= depth:
            self.levels.append([])
        self.levels[depth].append(run)

    def _store(self, lines: DataFrame) -> str:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = lines.repartition(buckets, *_KEY).write.bucketBy(buckets, *_KEY).sortBy(*_KEY)
        dealt.option("path", work_dir(self.spark, "line-run")).saveAsTable(name)
        return name

    def _forget(self, runs: list[str]) -> None:
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")


def hashed_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Rows (doc_id, version, line, hash, check) for each line long enough.

    ``version`` tells apart the texts of rows that share an id. Two hashes with
    different seeds make up the 128 bits that stand for a line.
    """
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content")
    )
    bare = lines.withColumn("content", F.btrim("content", F.lit(_SPACES))).where(F.char_length("content") >= least_chars)
    # lower() is fast but folds other letters too; where there are any, only A-Z may change
    ascii_only = F.octet_length("content") == F.char_length("content")
    a_to_z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = F.when(ascii_only, F.lower("content")).otherwise(F.translate("content", a_to_z, a_to_z.lower()))
    keyed = bare.withColumn("content", key)
    return keyed.select("doc_id", "version", "line", F.xxhash64("content").alias("hash"), F.xxhash64(F.lit(1), "content").alias("check"))


def repeated_lines(docs: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Rows (doc_id, version, dropped) with the numbers of the lines to drop."""
    spark = docs.sparkSession
    lines = saved(hashed_lines(docs, least_chars), "lines")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    cuts = sorted({int(c) for c in cuts})
    runs, dropped = LineRuns(spark), None
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        first = runs.add(runs.unseen(batch.groupBy(*_KEY).agg(F.min("doc_id").alias("doc_id"))))
        later = batch.join(first, [*_KEY, "doc_id"], "left_anti").select("doc_id", "version", "line")
        later = saved(later, "repeated-lines")
        dropped = later if dropped is None else dropped.unionByName(later)
    runs.close()
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))


def _split_and_kept(docs: DataFrame, batches: int, least_chars: int) -> DataFrame:
    """Rows (doc_id, row, lines, kept): the whole row, its lines, those to keep."""
    lines = F.coalesce(F.split("text", "\n", -1), F.array(F.lit(""))).alias("lines")
    places = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "text"}
    others = F.struct(*(F.col(f"`{c}`").alias(place) for c, place in places.items())).alias("row")
    whole = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), others, lines)
    marked = whole.join(repeated_lines(docs, batches, least_chars), ["doc_id", "version"], "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(numbers, lambda i: F.get("lines", i)))
    return marked.select("doc_id", "row", "lines", kept.alias("kept"))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with all columns, and ``text`` without repeated lines."""
    done = _split_and_kept(docs, batches, least_chars)
    text = F.array_join("kept", "\n")
    return done.select(*((text if c == "text" else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the rest."""
    done = _split_and_kept(table(spark, folder, "documents"), BATCHES, LEAST_CHARS)
    return done.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
