"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This ends the lineage: a lost executor costs no recomputation of what came
    before. The reread table also has a known size, so Spark broadcasts it in a
    join only if it is small, and otherwise may split its skewed partitions.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet dataset per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
