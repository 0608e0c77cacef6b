"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.common import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour instead."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (both.join(smallest, "node").where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct())


def _share_parent(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("parent").alias("least"))
    others = links.join(smallest, "node").where("parent > least").select(
        F.col("parent").alias("node"), F.col("least").alias("parent"))
    return smallest.select("node", F.col("least").alias("parent")).unionByName(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; component is its smallest node.

    ``edges`` has two columns of one comparable type; direction, repeats, self-links
    and NULLs don't matter. The two star steps alternate until the links no longer
    change, which takes about as many turns as the logarithm of the longest chain.
    Each turn groups with partial aggregation and joins on the node, so a hub is
    split by adaptive execution, and ends in the shared folder.
    """
    a, b = edges.columns
    links = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_share_parent(_toward_smallest(links)), "links")
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
