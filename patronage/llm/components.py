"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is an aggregate and a join over the links, so no component is ever held in
one task; the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import saved


def _attach_smallest(links: DataFrame) -> DataFrame:
    """(u, v) with ``m``: the smallest of u and all its neighbours in ``links``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of u is tied to the smallest neighbour of u."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _attach_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """u and its smaller neighbours are tied to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    tied = _attach_smallest(down)
    return (
        tied.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(tied.select("u", F.col("m").alias("v")))
        .where("u > v")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v: long) that is not its component's smallest.

    ``component`` is the smallest node that can be reached. Nodes without a link do not occur.
    """
    tied, before = saved(_small_star(links), "components"), None
    while True:
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tied.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        tied = saved(_small_star(_large_star(tied)), "components")
