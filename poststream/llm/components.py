"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link to another; ``root`` is one node of each component.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction, repeats and self-links do
    not matter. Each round every node joins the smallest node it is linked to, and the links are
    rewritten between the merged groups, until none is left. A hub costs no more than its links:
    they are reduced by aggregation before they move, and groups are never gathered.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    merges = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merge = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "merge")
        merges.append(merge)
        left = merge.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = merge.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = links.join(left, "a").select("ra", "b").distinct().join(right, "b").where("ra != rb")
        links = stored(moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("final"))
        found = merges.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return found
