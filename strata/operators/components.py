"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, root): where the chain of `links` (node, next) from each node ends.

    A node has at most one next node, and no chain leads back to its start.
    Each round doubles the steps followed, so the rounds grow with the
    logarithm of the longest chain.
    """
    reached = cut_lineage(links.select("node", F.col("next").alias("root")))
    while True:
        ahead = reached.select(F.col("node").alias("root"), F.col("root").alias("further"))
        reached = cut_lineage(reached.select("node", "root").join(ahead, "root", "left"))
        if reached.where("further is not null").isEmpty():
            return reached.select("node", "root")
        reached = reached.select("node", F.coalesce("further", "root").alias("root"))


def components(pairs: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of `pairs` (a, b) reaches.

    Each round, every node joins its smallest neighbour if that is smaller than
    itself.  The groups so formed are the nodes of the next round, until no
    link is left between groups.
    """
    links = cut_lineage(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    while not links.isEmpty():
        joined = chain_ends(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("next")))
        moved = joined.select(F.col("node").alias("root"), F.col("root").alias("to"))
        groups = cut_lineage(groups.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        for side in ("a", "b"):
            to = joined.select(F.col("node").alias(side), F.col("root").alias("to"))
            other = "b" if side == "a" else "a"
            links = links.join(to, side, "left").select(F.coalesce("to", side).alias(side), other)
        links = cut_lineage(
            links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
    return groups
