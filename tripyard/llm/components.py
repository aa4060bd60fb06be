"""Connected components of links between documents, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node that its links reach, for every node with a link.

    In each round every node hooks onto its smallest neighbour, chains of
    hooks are shortened to their roots, and the links are contracted to links
    between roots. Rounds end when none is left. ``links`` needs a and b.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(ordered.where("a < b").distinct(), "links")
    both = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    members = both.select("node", F.col("node").alias("component"))
    while edges.take(1):
        roots = stored(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "hooks")
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            longer = stored(roots.join(above, "root", "left").select("node", "root", "above"), "hooks")
            roots = longer.select("node", F.coalesce("above", "root").alias("root"))
            if not longer.where("above is not null").take(1):
                break

        def rooted(df: DataFrame, column: str) -> DataFrame:
            to = roots.select(F.col("node").alias(column), F.col("root").alias("to"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        members = stored(rooted(members, "component").select("node", "component"), "members")
        moved = rooted(rooted(edges, "a"), "b")
        edges = stored(
            moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )
    return members
