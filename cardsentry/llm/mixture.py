"""Mixing sources to target weights without drawing a document more often than its source allows.

A source's documents fall into blocks by a hash of their ids and texts. The blocks that the mix takes are exact quotas,
which a tree splits among the output shards: every node deals its quotas to its two halves by a multivariate
hypergeometric draw. Each shard then takes the next blocks of every source's permuted list and shuffles its rows.
What a row gets depends on the row alone once the blocks are dealt, so no ids are needed to find it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import read_documents, settle

#: Blocks that a source's documents are dealt to, and words of all sources for each output shard, about.
BLOCKS, SHARD_WORDS = 1_024, 8_000_000
#: The splitting tree's lower halves, of at most this many shards, are walked by tasks of their own.
SUBTREE = 64
#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all sizes, and how often a source may be used at most.
TOTAL, MOST = 1.5, 2.0


def targets(sizes: list[int], weights: tuple = WEIGHTS, total: float = TOTAL, most: float = MOST) -> list[float]:
    """Each source's share of ``total`` times all sizes by weight; none gets more than ``most`` times its size, and what
    that leaves over goes to the others by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    given, rest, open_ = [0.0] * len(sizes), total * sum(sizes), set(range(len(sizes)))
    while open_:
        share = rest / sum(weight[i] for i in open_)
        full = {i for i in open_ if share * weight[i] >= most * sizes[i]}
        for i in full or open_:
            given[i] = most * sizes[i] if full else share * weight[i]
        rest -= sum(given[i] for i in full)
        open_ = open_ - full if full else set()
    return given


@dataclass
class Draw:
    """What the mix takes of one source: its blocks in drawn order, and words still missing, to come from one more block."""

    blocks: list[int]
    cut: int | None
    missing: float


def draw_blocks(words: dict[int, int], target: float, rng: np.random.Generator) -> Draw:
    """Whole passes over all blocks, then permuted blocks as long as they fit."""
    size = sum(words.values())
    if not size:
        return Draw([], None, 0)
    passes = int(target // size)
    order = [int(b) for b in rng.permutation(sorted(words))]
    drawn, left, cut = order * passes, target - passes * size, None
    for block in order:
        if words[block] <= left:
            drawn.append(block)
            left -= words[block]
        elif cut is None:
            cut = block
    return Draw(drawn, cut if left >= 1 else None, left)


def deal(quotas: np.ndarray, start: np.ndarray, low: int, high: int, seed: int, leaf: int = 1) -> Iterator[tuple]:
    """Deal every source's quota of blocks to the shards from ``low`` up to ``high``, of nearly equal size.

    Yields (low, high, quotas, start) for each part of at most ``leaf`` shards; ``start`` counts the blocks of each source
    that shards before it take. A node's draw depends only on its range and ``seed``, so any task can walk any part.
    """
    if high - low <= leaf:
        yield low, high, quotas, start
        return
    middle = (low + high) // 2
    rng = np.random.default_rng([seed, low, high])
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * (middle - low) // (high - low), method="marginals")
    yield from deal(left, start, low, middle, seed, leaf)
    yield from deal(quotas - left, start + left, middle, high, seed, leaf)


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> list[np.ndarray]:
    """Each shard's number of blocks of every source."""
    return [part for _, _, part, _ in deal(quotas, np.zeros_like(quotas), 0, shards, seed)]


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """The rows of ``docs`` as ``row``, with in_source, size (words), block and the key that orders a block's rows."""
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("source").cast("string").alias("in_source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
        F.xxhash64("doc_id", "text", F.lit(seed + 1)).alias("key"))


def draw_sources(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """One row for each block that a source's mix takes, with its position in the drawn order, or with ``missing`` where the
    block is taken in part. A source's blocks, at most ``BLOCKS``, meet in one group."""

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        number, target = int(group["number"].iloc[0]), float(group["target"].iloc[0])
        drawn = draw_blocks(dict(zip(group["block"].tolist(), group["words"].tolist())), target, np.random.default_rng([seed, number]))
        rows = [(number, b, i, None) for i, b in enumerate(drawn.blocks)]
        if drawn.cut is not None:
            rows.append((number, drawn.cut, None, drawn.missing))
        return pd.DataFrame(rows, columns=["number", "block", "position", "missing"]).astype(
            {"position": "Int64", "missing": "float64"})

    wanted = blocks.where("words > 0").join(sources, blocks["in_source"].eqNullSafe(sources["name"])).select(
        "number", "target", "block", "words")
    return wanted.groupBy("number").applyInPandas(draw, "number long, block int, position long, missing double")


def shard_positions(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """(number, position, shard): the shard that takes each drawn block. Tasks walk the lower parts of the tree."""
    parts = [(low, high, part.tolist(), start.tolist())
             for low, high, part, start in deal(quotas, np.zeros_like(quotas), 0, shards, seed, SUBTREE)]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, part, first in batch.itertuples(index=False):
                for shard, _, taken, start in deal(np.array(part, np.int64), np.array(first, np.int64), low, high, seed):
                    number = np.repeat(np.arange(len(taken)), taken)
                    within = np.arange(len(number)) - np.repeat(np.cumsum(taken) - taken, taken)
                    yield pd.DataFrame({"number": number, "position": start[number] + within, "shard": np.int32(shard)})

    return spark.createDataFrame(parts, "low int, high int, part array<long>, first array<long>").repartition(
        len(parts)).mapInPandas(walk, "number long, position long, shard int")


def plan_mix(rows: DataFrame, seed: int) -> DataFrame:
    """For each source and block of ``rows``: source_size, target, the shards that take the block, one for each time, and
    where it is taken in part, the largest key that is taken (``last_key``) and by which shard (``last_shard``).

    The driver holds a few numbers for each source, and nothing for each block or document.
    """
    spark = rows.sparkSession
    blocks = settle(rows.groupBy("in_source", "block").agg(F.sum("size").alias("words")), "blocks")
    sizes = sorted(blocks.groupBy("in_source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([size for _, size in sizes])
    sources = spark.createDataFrame([(name, k, size, float(t)) for k, ((name, size), t) in enumerate(zip(sizes, wanted))],
                                    "name string, number long, source_size long, target double")
    drawn = settle(draw_sources(blocks, sources, seed), "drawn-blocks")
    quotas = np.zeros(len(sizes), np.int64)
    for number, n in drawn.where("position is not null").groupBy("number").count().collect():
        quotas[number] = n
    shards = max(1, min(int(quotas.sum()), 1 + int(sum(wanted)) // SHARD_WORDS))  # a block goes to one shard whole
    dealt = drawn.join(shard_positions(spark, quotas, shards, seed), ["number", "position"]).groupBy("number", "block").agg(
        F.sort_array(F.collect_list("shard")).alias("shards"))  # a block is drawn at most twice

    # Of a block that is taken in part, rows are taken in the order of their keys up to what is missing, to the nearest.
    cuts = drawn.where("missing is not null").join(sources, "number").select("name", "number", F.col("block").alias("cut"), "missing")
    order = Window.partitionBy("number").orderBy("key")
    last = (rows.join(cuts, rows["in_source"].eqNullSafe(cuts["name"]) & (rows["block"] == cuts["cut"]))
            .groupBy("number", "cut", "missing", "key").agg(F.sum("size").alias("size"))
            .withColumn("so_far", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("so_far - size / 2 <= missing").groupBy("number", F.col("cut").alias("block")).agg(F.max("key").alias("last_key")))
    plan = (blocks.join(sources, blocks["in_source"].eqNullSafe(sources["name"])).drop("name", "words")
            .join(dealt, ["number", "block"], "left").join(last, ["number", "block"], "left"))
    return settle(plan.select(
        F.col("in_source").alias("plan_source"), F.col("block").alias("plan_block"), "source_size", "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"), "last_key",
        F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(shards)).cast("int").alias("last_shard")), "mixture-plan")


def dealt_rows(docs: DataFrame, seed: int) -> DataFrame:
    """``measured`` rows with source_size, target and ``shards``: the shards that take the row, one for each time."""
    rows = measured(docs, seed)
    plan = plan_mix(settle(rows.drop("row"), "sizes"), seed)  # a stored table, so that only a small one is broadcast
    return rows.join(plan, rows["in_source"].eqNullSafe(plan["plan_source"]) & (rows["block"] == plan["plan_block"])).withColumn(
        "shards", F.when(F.col("key") <= F.col("last_key"), F.array_append("shards", F.col("last_shard"))).otherwise(F.col("shards")))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, as often as they are taken, with ``mix_shard``; shuffled within shards.

    Null and empty texts are never taken, and null sources are one source. Ids may be null or repeat: rows are told apart
    by id and text, and only rows equal in both are taken alike. A column ``mix_shard`` of ``docs`` is replaced; all others
    stay as they are, whatever their names. An empty table gives an empty mix.
    """
    taken = dealt_rows(docs.drop("mix_shard"), seed).where("size > 0").select(
        "row", "key", F.posexplode("shards").alias("copy", "mix_shard"))
    shuffled = taken.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64("key", "copy"))
    return shuffled.select("row.*", "mix_shard")


def mixture_shares(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: doc_id, size (words), source_size, target and taken (words of the row that the mix takes).

    Null texts have size 0. Repeated rows and null ids each give a row; columns other than doc_id, source and text are
    ignored.
    """
    return dealt_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text"), seed).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixture_shares(read_documents(spark, data_dir))
