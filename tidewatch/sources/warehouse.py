"""Writing the warehouse: partition replacement, upserts, logs and text reports.

Tables are Parquet folders, the large ones partitioned by their date column.
An upsert reads only the partitions its batch touches, merges them with the
batch, stages the merged partitions in full (in ``_staging/<table>`` next to
the table), and only then moves them into the table, so merged rows are written
once. The partitions they replace are moved to ``<copy>.replaced`` and stay there:
a bad load can be undone, and nothing but a retention rule of yours deletes them.
An unpartitioned table is small and is written anew from its staged copy. A run
that dies between staging and replacement leaves a complete staged copy behind;
the next upsert into the table goes on with it first, so a half-replaced table is
repaired before new data is merged.

Whether a staged copy counts is recorded beside it, never in it: ``<copy>.staged``
appears once it is complete, and ``<copy>.applied`` before any of it is deleted.
A copy that was deleted in part can therefore never be taken for a whole one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import work_dir

STAGING = "_staging"
STAGED, APPLIED, REPLACED = ".staged", ".applied", ".replaced"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def touch(spark: SparkSession, path: str) -> None:
    """Leave an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the current run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS") or bool(
        [d for d in list_dirs(spark, path) if not d.rsplit("/", 1)[-1].startswith(("_", "."))])


def write_table(df: DataFrame, path: str, partition_col: str | None) -> None:
    """Create a new table (an existing folder is an error, never overwritten)."""
    writer = df.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def staging_root(table: str) -> str:
    parent, name = table.rstrip("/").rsplit("/", 1)
    return f"{parent}/{STAGING}/{name}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that doesn't exist yet."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if not fs.rename(_fs(spark, source)[1], p):
        raise OSError(f"cannot move {source} to {target}")


def _apply_staged(spark: SparkSession, table: str, staged: str, partition_col: str | None) -> None:
    """Put a staged copy in place. Partitions that were moved before a stop are no
    longer staged, so a second attempt goes on with the rest."""
    if partition_col:
        for partition in list_dirs(spark, staged):
            name = partition.rsplit("/", 1)[-1]
            if path_exists(spark, f"{table}/{name}"):
                _move(spark, f"{table}/{name}", f"{staged}{REPLACED}/{name}")
            _move(spark, partition, f"{table}/{name}")
    else:
        spark.read.parquet(staged).write.mode("overwrite").parquet(table)
    touch(spark, staged + APPLIED)


def repair(spark: SparkSession, table: str, partition_col: str | None) -> int:
    """Re-apply staged partitions that a failed run wrote but did not finish
    replacing. Returns how many staged copies were applied."""
    applied = 0
    for staged in list_dirs(spark, staging_root(table)):
        if path_exists(spark, staged + STAGED) and not path_exists(spark, staged + APPLIED):
            _apply_staged(spark, table, staged, partition_col)
            applied += 1
    return applied


def replace_partitions(spark: SparkSession, merged: DataFrame, table: str, partition_col: str | None) -> None:
    """Replace exactly the partitions present in ``merged`` (the whole table
    when it is unpartitioned), via a staged copy. Rows are dealt out by partition
    first, so that a partition gets few files; Spark splits large ones."""
    staged = f"{staging_root(table)}/{uuid.uuid4().hex}"
    if partition_col:
        merged = merged.hint("rebalance", partition_col)
    writer = merged.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(staged)
    touch(spark, staged + STAGED)
    _apply_staged(spark, table, staged, partition_col)
    _delete_own(spark, staged)


def touched_rows(stored: DataFrame, batch: DataFrame, col: str) -> DataFrame:
    """Stored rows in the partitions that a batch touches. The join prunes the
    other partitions from the scan."""
    return stored.join(batch.select(col).distinct(), col, "left_semi")


def upsert_by_key(spark: SparkSession, table: str, batch: DataFrame, key: str, keep_first: Sequence[str] = (),
                  partition_col: str | None = None) -> DataFrame:
    """Insert new keys and overwrite existing ones, except ``keep_first`` columns,
    which keep their stored value. The batch must hold one row per key.

    Without ``partition_col`` the table is small (a summary) and is rewritten
    whole; with it, only the partitions the batch touches are read and replaced.
    """
    repair(spark, table, partition_col)
    columns = batch.columns
    if not table_exists(spark, table):
        replace_partitions(spark, batch, table, partition_col)
        return read_table(spark, table)
    old = read_table(spark, table)
    if partition_col:
        old = touched_rows(old, batch, partition_col)
    b = batch.alias("b")
    o = old.alias("o")
    joined = b.join(o, F.col(f"b.{key}") == F.col(f"o.{key}"), "full_outer")
    in_old = F.col(f"o.{key}").isNotNull()
    in_new = F.col(f"b.{key}").isNotNull()
    cols = []
    for c in columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"b.{c}"), F.col(f"o.{c}")).alias(c))
        elif c in keep_first:
            cols.append(F.when(in_old, F.col(f"o.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            cols.append(F.when(in_new, F.col(f"b.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    replace_partitions(spark, joined.select(*cols), table, partition_col)
    return read_table(spark, table)


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def append_new_rows(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append the rows that the table does not hold yet, each once, so that a
    repeated run adds nothing. NULLs count as equal."""
    df = df.distinct()
    if table_exists(spark, path):
        stored = read_table(spark, path).select(df.columns).distinct().alias("stored")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in df.columns]
        df = df.alias("new").join(stored, same, "left_anti")
    append_rows(df, path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back: it is
    computed once, and a lost executor costs nothing that came before."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_once(spark: SparkSession, df: DataFrame, table: str) -> Iterator[DataFrame]:
    """``df`` computed by a single write and read back, for rows on their way into
    ``table``. They lie in a new folder beside its staged copies until the block ends."""
    path = f"{staging_root(table)}-incoming/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _delete_own(spark, path)


def settled(df: DataFrame) -> DataFrame:
    """A report's few rows, computed once for all later uses."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def write_report(df: DataFrame, path: str, col: str = "report") -> None:
    """Save the text column of a small report result as one file of lines in a
    new folder (an existing folder is an error, never overwritten)."""
    df.select(F.coalesce(F.col(col), F.lit(""))).coalesce(1).write.mode("errorifexists").text(path)
