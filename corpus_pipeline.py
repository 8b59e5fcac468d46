"""The corpus pipeline: from raw documents to a mixed, clean training corpus.

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next begins, so a lost executor costs no more than
a part of one stage. All stages but the last return the columns they got; line
deduplication also brings ``n_chars`` up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, line_dedup, quality_rules, simhash, source_mixing
from tidewatch.llm.staging import saved, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_documents(docs, quality_rules.learn_rules(docs, table(spark, sf_dir, "labels")))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that earlier ones have."""
    done = line_dedup.drop_repeated_lines(docs)
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line deduplication", keep_first_lines),
    ("near-copy removal", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
