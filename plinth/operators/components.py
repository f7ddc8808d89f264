"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.plans.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``a``, ``b`` links.

    Each round gives every node its smallest neighbour as parent and replaces the links by those
    between the parents, until none is left. The rounds needed grow with the logarithm of a
    component's width. Each round is written, so lineage stays short. Null ends are ignored.
    """
    links, _ = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        parents = ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("parent"))
        parents, _ = materialize(parents, "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            up = parents.withColumnRenamed("node", "component")
            labels = labels.join(up, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
            labels, _ = materialize(labels, "labels")
        a, b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"p{x}")) for x in "ab")
        moved = links.join(a, "a").join(b, "b").filter("pa != pb")
        links, _ = materialize(moved.select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
    return labels
