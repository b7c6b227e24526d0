"""Groups of connected nodes in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import cut_lineage


def _roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` after every node has followed its lowest neighbour as far as that leads."""
    steps = links.groupBy("a").agg(F.min("b").alias("to"))
    # Two nodes that are each other's lowest neighbour end a path; no longer circle can arise. The lower of them is the root.
    back = steps.select(F.col("a").alias("to"), F.col("to").alias("back"))
    ends = (F.col("back") == F.col("a")) & (F.col("a") < F.col("to"))
    now = cut_lineage(steps.join(back, "to").select(F.col("a").alias("node"), F.when(ends, F.col("a")).otherwise(F.col("to")).alias("root")))
    while True:
        # Each pass doubles the distance that a node looks ahead.
        ahead = now.select(F.col("node").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(now.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        now = further.drop("moved")
        if further.where("moved").isEmpty():
            return now


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the lowest node of its group, for every node with a link to another.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links of a node to itself don't matter. Each round
    merges every node with at least one neighbour, so a group of n nodes takes at most log2(n) rounds, however long its chains.
    """
    links = links.where("a <> b")
    links = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    found = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        merged = _roots(links)
        moved = merged.select(F.col("node").alias("root"), F.col("root").alias("_to"))
        found = cut_lineage(found.join(moved, "root", "left").select("node", F.coalesce("_to", "root").alias("root")))
        ends = [merged.select(F.col("node").alias(c), F.col("root").alias(f"_{c}")) for c in ("a", "b")]
        links = cut_lineage(links.join(ends[0], "a").join(ends[1], "b").where("_a <> _b")
                            .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    lowest = found.groupBy("root").agg(F.min("node").alias("group_id"))
    return found.join(lowest, "root").select("node", "group_id")
