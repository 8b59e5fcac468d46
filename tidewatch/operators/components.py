"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.warehouse import stored as saved


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link once, as (high, low), without links of a node to itself."""
    return links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    )
    least = saved(both.groupBy("node").agg(F.least("node", F.min("next")).alias("least")), "star-least")
    larger = links.select(F.col("low").alias("node"), F.col("high").alias("next"))
    return _ordered(larger.join(least, "node"), "next", "least")


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = saved(links.groupBy("high").agg(F.min("low").alias("least")), "star-least")
    moved = links.join(least, "high").select("low", "least")
    return _ordered(moved.unionByName(least.select(F.col("high").alias("low"), "least")), "low", "least")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for each node that has a link to another one.

    ``component`` is the smallest node that can be reached. Large and small
    stars alternate until nothing changes; that takes about the logarithm of the
    longest path, and no step gathers the links of a node in one task. Links
    with a null end are ignored.
    """
    print_of = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
    links = saved(_ordered(links, a, b), "links")
    before = print_of(links)
    while before[0]:
        links = saved(_small_star(saved(_large_star(links), "links")), "links")
        after = print_of(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
