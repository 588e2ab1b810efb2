"""Connected components of very large link tables, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Nodes may be numbers or text.

    Two steps alternate until nothing changes. The first points every larger
    neighbour of a node at the smallest one, the second does the same for its
    smaller neighbours, so each component shrinks to a star in a logarithmic
    number of rounds. The smallest neighbour comes from an aggregate and is
    joined back with one row per node, so a node with very many links is split
    over tasks. Each round is checkpointed, which also lets it survive lost
    executors. Links with a null end and loops are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node without a smaller neighbour keeps no link of its own: its neighbours point at it.
        large = large.filter("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = (small.select("u", F.col("m").alias("v"))
                 .union(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        # Order-free totals of the links: equal totals twice running mean that the stars are final.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
