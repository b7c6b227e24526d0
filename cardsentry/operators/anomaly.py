"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Spark draws each tree's sample, grows the trees in parallel (one small group
of at most ``sample_size`` rows per tree, through ``applyInPandas``), and
scores the whole table with a vectorised pandas UDF. The fitted forest is a
fixed-size array table (trees x nodes, nodes < 2 * sample_size), so shipping
it to every task is bounded no matter how large the scored table is.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


SEED = 42
#: Hashes are counted in 2^RANGE_BITS ranges.
RANGE_BITS = 14
TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("split", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("size", T.ArrayType(T.IntegerType())),
])


def average_path(n: float) -> float:
    """c(n): mean unsuccessful-search path length of a binary search tree with n keys."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow(points: np.ndarray, rng: np.random.Generator, limit: int):
    """One isolation tree as flat arrays (feature -1 marks a leaf)."""
    feature, split, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(points)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node = len(feature)
        feature.append(-1), split.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if parent is not None:
            (left if side == 0 else right)[parent] = node
        if depth >= limit or len(idx) <= 1:
            continue
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        s = float(rng.uniform(lo[f], hi[f]))
        feature[node], split[node] = f, s
        go_left = sub[:, f] < s
        stack.append((idx[~go_left], depth + 1, node, 1))
        stack.append((idx[go_left], depth + 1, node, 0))
    return feature, split, left, right, size


def smallest_hashes(rows: DataFrame, seed: int, size: int) -> DataFrame:
    """The ``size`` rows with the smallest hash of seed and id, or all rows if there are fewer.

    Rows are first counted by ranges of the hash. Only those in the ranges that hold the smallest ones are then sorted, so
    the last sort gets little more than ``size`` rows from however many partitions.
    """
    key = F.xxhash64(F.lit(seed), "id")
    part = F.shiftright(key, 64 - RANGE_BITS)
    counts = sorted(map(tuple, rows.groupBy(part.alias("part")).count().collect()))  # at most 2^RANGE_BITS numbers
    reached = list(accumulate(n for _, n in counts))
    last = next((p for (p, _), n in zip(counts, reached) if n >= size), None)
    return (rows if last is None else rows.where(part <= last)).orderBy(key, "id").limit(size)


def fit_isolation_forest(rows: DataFrame, features: list[str], trees: int = 100, sample_size: int = 256,
                         seed: int = SEED) -> DataFrame:
    """Fit the forest on ``rows``: one row per tree with its node arrays.

    All trees draw from one pool: the rows with the smallest hash of seed and id,
    four times as many as the trees take together (or all rows, if there are
    fewer). Each tree's sample is the ``sample_size`` pool rows with the smallest
    ``md5(seed:tree:id)``. Neither depends on how the rows are partitioned.
    """
    pool = smallest_hashes(rows.select("id", *features), seed, 4 * trees * sample_size)
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    exploded = pool.select("id", *features, tree_ids)
    keyed = exploded.withColumn("_k", F.md5(F.concat(F.lit(f"{seed}:"), F.col("tree").cast("string"),
                                                     F.lit(":"), F.col("id").cast("string"))))
    w = Window.partitionBy("tree").orderBy("_k")
    sampled = keyed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample_size)
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + tree)
        pts = pdf[features].to_numpy(dtype=float)
        f, s, lft, rgt, sz = _grow(pts, rng, limit)
        return pd.DataFrame({"tree": [tree], "feature": [f], "split": [s], "left": [lft], "right": [rgt],
                             "size": [sz]})

    return sampled.select("tree", *features).groupBy("tree").applyInPandas(grow, TREE_SCHEMA)


def score_isolation_forest(spark: SparkSession, df: DataFrame, forest: DataFrame, features: list[str],
                           sample_size: int = 256, out: str = "anomaly_score") -> DataFrame:
    """Score every row: 2^(-mean path / c(sample_size)) - 0.5, higher is stranger."""
    trees = [(r["feature"], r["split"], r["left"], r["right"], r["size"])
             for r in forest.orderBy("tree").collect()]
    packed = spark.sparkContext.broadcast([tuple(np.asarray(a) for a in t) for t in trees])
    norm = average_path(sample_size)

    @F.pandas_udf(T.DoubleType())
    def anomaly(*cols: pd.Series) -> pd.Series:
        pts = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        total = np.zeros(len(pts))
        for feat, split, left, right, size in packed.value:
            node = np.zeros(len(pts), dtype=np.int64)
            depth = np.zeros(len(pts))
            active = feat[node] >= 0
            while active.any():
                i = np.flatnonzero(active)
                nd = node[i]
                go_left = pts[i, feat[nd]] < split[nd]
                node[i] = np.where(go_left, left[nd], right[nd])
                depth[i] += 1
                active = feat[node] >= 0
            total += depth + np.array([average_path(s) for s in size])[node]
        mean = total / max(len(packed.value), 1)
        return pd.Series(np.power(2.0, -mean / norm) - 0.5)

    return df.withColumn(out, anomaly(*[F.col(c).cast("double") for c in features]))
