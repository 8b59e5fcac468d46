"""Forecasts of a post's score one day after it was first seen.

Posts grow by a factor that depends on how many points they have and how much they
are discussed. The model is a small table of such factors: the median growth of
past posts in each cell of score and comments, of each score level, and of all.
A cell with few posts isn't used, the next wider one is. Medians resist the few
posts that explode or vanish, and the same history always gives the same model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A cell counts from so many posts on.
ENOUGH = 30


def _size(score: str) -> Column:
    return F.log1p(F.when(F.col(score) > 0, F.col(score)).otherwise(F.col(score) * 0).cast("double"))


def first_snapshots(posts: DataFrame) -> DataFrame:
    """Each post's earliest snapshot: rows (id, run_date, first_score, num_comments,
    actual), where ``actual`` is the score on the next calendar day, if known."""
    in_order = Window.partitionBy("id").orderBy("run_date")
    placed = posts.select(
        "id", "run_date", F.col("score").alias("first_score"), "num_comments",
        F.row_number().over(in_order).alias("place"),
        F.when(F.lead("run_date").over(in_order) == F.date_add("run_date", 1), F.lead("score").over(in_order)).alias("actual"),
    )
    return placed.where("place = 1").drop("place")


def _with_cells(firsts: DataFrame) -> DataFrame:
    """The score level, and the comments in proportion to the score. Both have few
    values, however many posts there are."""
    level = F.floor(2 * _size("first_score")).cast("int")
    talk = F.floor(_size("num_comments") - _size("first_score")).cast("int")
    return firsts.withColumns({"level": level, "talk": F.when(F.col("num_comments").isNotNull(), talk)})


def learn_growth(firsts: DataFrame) -> DataFrame:
    """The model, rows (level, talk, width, growth), from posts whose next day is
    known. ``width`` is 0 for a cell, 1 for a score level and 3 for all posts."""
    # rounded, so that a median counts few distinct values
    growth = F.round(_size("actual") - _size("first_score"), 3).alias("growth")
    known = _with_cells(firsts.where("first_score is not null and actual is not null")).select("level", "talk", growth)
    found = known.rollup("level", "talk").agg(F.grouping_id().cast("int").alias("width"), F.count("*").alias("posts"), F.median("growth").alias("growth"))
    return found.where((F.col("posts") >= ENOUGH) | ((F.col("width") == 3) & (F.col("posts") > 0))).drop("posts")


def predict_scores(firsts: DataFrame, model: DataFrame) -> DataFrame:
    """``firsts`` with the score ``predicted`` for the next day. A model that learned
    nothing predicts the first score again."""
    found = _with_cells(firsts)
    for width, keys in ((0, ["level", "talk"]), (1, ["level"]), (3, [])):
        part = model.where(F.col("width") == width).select(*keys, F.col("growth").alias(f"growth_{width}"))
        same = [found[k].eqNullSafe(part[k]) for k in keys] or [F.lit(True)]
        found = found.join(F.broadcast(part), same, "left").select(found["*"], f"growth_{width}")  # at most a few hundred rows
    growth = F.coalesce("growth_0", "growth_1", "growth_3")
    grown = F.expm1(_size("first_score") + growth)
    return found.withColumn("predicted", F.coalesce(grown, F.col("first_score").cast("double"))).select(*firsts.columns, "predicted")
