"""Posts that tell the same story under nearly the same title.

Two titles match if enough of their words are common to both. Titles with the same
words are one node, however often they were posted. With the words of each title in
one order, rarest first, the three rarest words that two matching titles share stand
among the first few words of both. So titles meet by such triples, which stay rare
in a table of any size, while single words get common as it grows.

Titles linked through others tell one story, so not every match has to be found: the
titles of a triple are first compared with one of them, and then only with those
that are not yet in the same story. A title that was posted in very many variants
therefore costs no comparison of all its variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import tokens
from tidewatch.operators.components import connected_components
from tidewatch.sources import warehouse as W

#: Share of the words of either title that both must have, in percent.
LEAST_COMMON = 70


def _ordered_titles(nodes: DataFrame) -> DataFrame:
    """Rows (node, words) with the words of each node ordered, rarest first."""
    each = nodes.select("node", F.explode("words").alias("word"))
    ranked = each.join(each.groupBy("word").agg(F.count("*").alias("titles")), "word")
    ordered = ranked.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("titles", "word"))).alias("ranked"))
    return W.stored(ordered.select("node", F.col("ranked.word").alias("words")), "ranked-titles")


def _triples(titles: DataFrame, least: int) -> DataFrame:
    """Rows (node, triple) for all triples of a title's first words, as hashes."""
    # a match leaves out (100 - least) % of a title's words at most, so the first three
    # words that it keeps are among these; two fillers stand in where it keeps fewer
    size = F.size("words")
    hashed = F.concat(F.transform("words", lambda w: F.xxhash64(w)), F.array(F.lit(1).cast("long"), F.lit(2).cast("long")))
    first = titles.select("node", F.slice(hashed, 1, (size - F.ceil(size * least / 100) + 3).cast("int")).alias("first"))
    after = lambda i: F.slice("first", i + 2, F.size("first"))
    triples = F.flatten(F.transform("first", lambda a, i: F.flatten(F.transform(
        after(i), lambda b, j: F.transform(after(i + j + 1), lambda c: F.xxhash64(a, b, c))))))
    return first.select("node", F.explode(triples).alias("triple"))


def _matches(pairs: DataFrame, titles: DataFrame, least: int) -> DataFrame:
    """Those of the pairs (a, b) whose words match."""
    of_a, of_b = (titles.select(F.col("node").alias(end), F.col("words").alias(f"of_{end}")) for end in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    near = 100 * both >= least * (F.size("of_a") + F.size("of_b") - both)
    return pairs.distinct().join(of_a, "a").join(of_b, "b").where(near).select("a", "b")


def linked_titles(nodes: DataFrame, least: int = LEAST_COMMON) -> DataFrame:
    """Rows (node, component) of the nodes that match another one, from rows (node,
    words) with distinct words. Nodes linked through matches share a component."""
    titles = _ordered_titles(nodes)
    same = Window.partitionBy("triple")
    met = _triples(titles, least).select("node", "triple", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
    met = W.stored(met.where("first < last").select("node", "triple", "first"), "titles-by-triple")
    links = W.stored(_matches(met.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")), titles, least), "title-links")
    known = connected_components(links, "a", "b")
    met = met.join(known, "node", "left").select("node", "triple", F.coalesce("component", "node").alias("story"))
    apart = met.groupBy("triple").agg(F.min("story").alias("low"), F.max("story").alias("high")).where("low < high")
    met = W.stored(met.join(apart, "triple", "left_semi"), "titles-apart")
    a, b = (met.select("triple", F.col("node").alias(end), F.col("story").alias(f"story_{end}")) for end in "ab")
    others = a.join(b, "triple").where("story_a < story_b").select("a", "b")
    return connected_components(links.unionByName(_matches(others, titles, least)), "a", "b")


def reposted(posts: DataFrame, least: int = LEAST_COMMON) -> DataFrame:
    """Rows (id, story_id, story_posts, story_communities) for every post whose
    story has at least two posts.

    ``story_id`` is the story's earliest post. Copies of a row count once; titles
    without any word match nothing.
    """
    once = posts.select("id", "created_utc", "subreddit", F.array_sort(F.array_distinct(tokens(F.lower("title")))).alias("words"))
    once = W.stored(once.where(F.size("words") > 0).dropDuplicates(["id"]), "titled-posts")
    nodes = W.stored(once.select("words").distinct().withColumn("node", F.monotonically_increasing_id()), "title-nodes")
    stories = nodes.join(linked_titles(nodes, least), "node", "left").select("words", F.coalesce("component", "node").alias("story"))
    told = W.stored(once.join(stories, "words").select("id", "created_utc", "subreddit", "story"), "told-posts")
    sums = told.groupBy("story").agg(
        F.min_by("id", F.struct("created_utc", "id")).alias("story_id"), F.count("*").alias("story_posts"),
        F.count_distinct("subreddit").alias("story_communities"))
    return told.select("id", "story").join(sums.where("story_posts > 1"), "story").drop("story")
