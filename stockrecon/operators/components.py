"""Connected components of an undirected graph given as a table of links.

Alternating stars: the "large" step hangs every neighbour larger than a node on the smallest
node around it, the "small" step does the same with the smaller neighbours.  Both keep each
component connected and only lower the ends of its links, so the links end up as one star
per component around its smallest node, in O(log^2 n) rounds for a chain in any order.  The
loop runs over rounds, never over data, until the links no longer change; each round's links
are checkpointed to cut lineage.  Every step is a grouped minimum (partial per task) joined
back to the links, so a node with very many neighbours is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import scratch_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(centre, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    centre = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(centre, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centre.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node of its component.

    ``links`` has two columns of one orderable type; NULL ends and self-links are ignored.
    """
    scratch_root(links.sparkSession)  # makes sure that there is a checkpoint folder
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"),
                          F.col(b).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("a") != F.col("b")))
             .select("a", "b").distinct().checkpoint())
    before = _fingerprint(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
