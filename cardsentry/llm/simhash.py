"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are dealt to shards by a tree of vantage points: each node keeps one fingerprint and a
radius, and sends what lies within the radius to one side. A fingerprint is stored in one shard and also asked
about in every other shard that the triangle inequality leaves open, so no pair within the distance is missed.
Inside a shard the same splitting goes on until the rest is small enough to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardsentry.llm.components import components
from cardsentry.llm.shared import raw_text, read_documents, settle

#: Shingles hashed at once; bounds the memory that a very long text takes.
BLOCK = 1 << 16
#: The tree over all fingerprints is fitted on a quarter of them, at most this many.
TREE_SAMPLE = 65_536
#: Fingerprints that a shard stores, about: few while there are under ``SHARDS`` shards, then up to 16 MB. A fingerprint is
#: sent to more shards the more there are, so fewer and larger ones keep the shuffle small.
SMALL_SHARD, SHARDS, SHARD = 8_192, 32, 2_000_000
#: Below this many stored fingerprints, a shard compares directly.
LEAF = 192


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The SimHash of a text's ``size``-word shingles, as an unsigned 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(hashes, np.uint64, min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id and ``print``, the fingerprint's 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, print long")


def split(points: np.ndarray, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius for ``points``: of the radii that leave a quarter on each side, the one with the
    fewest points near its border. None if all points lie at the same distance."""
    draw = np.random.default_rng(seed)
    best = None
    for point in draw.choice(points, min(8, len(points)), replace=False):
        counts = np.bincount(np.bitwise_count(points ^ point), minlength=72)
        within = np.cumsum(counts)
        for radius in range(65):
            if min(within[radius], len(points) - within[radius]) * 4 >= len(points):
                border = within[radius + 2] - (within[radius - 2] if radius > 1 else 0)
                if best is None or border < best[0]:
                    best = border, point, radius
    return best and best[1:]


class Tree:
    """A binary tree of vantage points with numbered shards as leaves."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.shards = 0
        self.root = self._grow(sample, shards, 1)

    def _grow(self, sample: np.ndarray, shards: float, seed: int):
        found = split(sample, seed % (1 << 32)) if shards > 1 and len(sample) > 8 else None
        if found is None:
            self.shards += 1
            return self.shards - 1
        point, radius = found
        near = np.bitwise_count(sample ^ point) <= radius
        part = near.mean()
        return (point, radius, self._grow(sample[near], shards * part, 2 * seed),
                self._grow(sample[~near], shards * (1 - part), 2 * seed + 1))

    def deal(self, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of fingerprint, shard, and whether the shard stores it or is only asked about it."""
        out, todo = [], [(self.root, prints, np.ones(len(prints), bool))]
        while todo:
            node, at, home = todo.pop()
            if not len(at):
                continue
            if not isinstance(node, tuple):
                out.append((at, np.full(len(at), node, np.int32), home))
                continue
            point, radius, inner, outer = node
            far = np.bitwise_count(at ^ point).astype(np.int64)
            near = far - distance <= radius
            todo.append((inner, at[near], home[near] & (far[near] <= radius)))
            near = far + distance > radius
            todo.append((outer, at[near], home[near] & (far[near] > radius)))
        return tuple(map(np.concatenate, zip(*out))) if out else (prints, prints.astype(np.int32), prints.astype(bool))


def group(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Merge the labels of linked positions: each group ends with its smallest label."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label != label[label]).any():
            label = label[label]


def shard_links(asked: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``distance`` connect, at most one for each fingerprint.

    ``asked`` holds distinct fingerprints; ``home`` marks those that the shard stores.
    """
    label = np.arange(len(asked))
    todo = [(np.flatnonzero(home), np.arange(len(asked)), 1)]
    while todo:
        stored, asking, seed = todo.pop()
        found = split(asked[stored], seed % (1 << 32)) if len(stored) > LEAF else None
        if found is None:
            step = max(1, (1 << 21) // max(1, len(stored)))
            for i in range(0, len(asking), step):
                part = asking[i:i + step]
                x, y = np.nonzero(np.bitwise_count(asked[part][:, None] ^ asked[stored][None, :]) <= distance)
                label = group(part[x], stored[y], label)
            continue
        point, radius = found
        far, own = (np.bitwise_count(asked[x] ^ point).astype(np.int64) for x in (asking, stored))
        todo.append((stored[own <= radius], asking[far - distance <= radius], 2 * seed))
        todo.append((stored[own > radius], asking[far + distance > radius], 2 * seed + 1))
    other = np.flatnonzero(label != np.arange(len(asked)))
    return asked[other], asked[label[other]]


def shard_count(prints: int) -> float:
    return max(min(prints / SMALL_SHARD, SHARDS), prints / SHARD)


def print_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between the distinct values of ``print`` that have the same components as all pairs within
    ``distance`` bits."""
    n = prints.count()
    part = min(0.25, TREE_SAMPLE / max(n, 1))
    chosen = prints.where(F.pmod(F.xxhash64("print"), F.lit(1_000_003)) < int(part * 1_000_003)).select("print")
    sample = np.sort(np.array([r[0] for r in chosen.collect()], np.int64)).view(np.uint64)
    tree = Tree(sample, shard_count(n))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shard, home = tree.deal(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(shard), pa.array(home)],
                                             names=["print", "shard", "home"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(rows["print"].to_numpy().view(np.uint64), rows["home"].to_numpy(), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "print long, shard int, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach.

    Fingerprints link at ``distance`` or fewer differing bits. Null and empty texts and texts of blanks have the
    fingerprint zero and link like any other. Repeated rows and ids each give a row; null ids never name a component
    unless it has no other. Other columns are ignored. Copies collapse to one fingerprint before anything is compared.
    """
    prints = settle(fingerprints(docs, size), "fingerprints")
    classes = settle(prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    roots = components(print_links(classes, distance))
    rooted = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "first_id", "copies", "root")
    named = rooted.where("root is not null").groupBy("root").agg(F.min("first_id").alias("smallest"))
    ids = settle(rooted.where("copies > 1 or root is not null").join(named, "root", "left")
                 .select("print", F.coalesce("smallest", "first_id").alias("component_id")), "components")
    return prints.join(ids, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: the one with the smallest doc_id, null ids last.

    Rows that share an id or have none are told apart by a number that is stored with each row. Null and empty texts are
    copies of each other. All columns keep their values, whatever their names; an empty table stays empty.
    """
    number = "near_copy_row"
    while number in map(str.lower, docs.columns):
        number += "_"
    numbered = settle(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    ids = numbered.select(F.col(number).alias("row"), F.col("doc_id").alias("own_id"))
    groups = near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"), size, distance)
    members = settle(ids.join(groups, ids["row"] == groups["doc_id"]).select("row", "own_id", "component_id"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull().alias("no_id"), "own_id", "row")).alias("first"))
    copies = members.select("row").join(first.select("first.row"), "row", "left_anti")
    return numbered.join(settle(copies.withColumnRenamed("row", number), "near-duplicates"), number, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word SimHash at two bits or fewer."""
    return near_duplicates(read_documents(spark, data_dir))
