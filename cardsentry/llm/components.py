"""Connected components of a links table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.shared import settle


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return _distinct(both.join(low, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each smaller neighbour of a node, and the node, to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return _distinct(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(low.select("a", F.col("low").alias("b"))))


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that has a link.

    ``links`` has two long columns ``a`` and ``b`` in any direction; repeats and links to oneself are harmless.
    Each pass is stored, so the plan stays short; passes grow with the logarithm of the longest chain.
    """
    now = settle(_distinct(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                 "links")
    before, state = None, _state(now)
    while state != before and state[0]:
        now = settle(_small_star(_large_star(now)), "links")
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
