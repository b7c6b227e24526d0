"""Whitening of embeddings: principal components with unit variance.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each step is one pass of Spark over the
vectors: every block multiplies its rows by a direction (Xv) and its columns by the result (X'u), and only sums of one number per
dimension leave the tasks. All earlier left vectors are X times a small matrix, so they are never stored, and both sides are
orthogonalised in full against all earlier steps with matrices of the size of one embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import settle

#: Whole steps to which an entry is rounded down, for each unit.
STEPS = 256
#: Vectors that a block holds.
BLOCK = 16_384
#: A step below this share of the largest one is rounding error.
ROUNDING = 1e-11
LARGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    """Fitted on ``n`` different vectors: their sums, the components as columns, and the share of variance and deviation of each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def whole_steps(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has no missing and no non-finite entry, with ``x``: its entries in whole steps."""
    entries = F.transform(column, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN counts as larger than any number
    return vectors.where(F.col(column).isNotNull() & usable).withColumn("x", F.transform(entries, lambda c: F.floor(c * STEPS)))


def packed(distinct: DataFrame) -> DataFrame:
    """Blocks of vectors as bytes, so that a pass does not unpack arrays again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                block = batch.column(0)[i:i + BLOCK].flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(block, np.int64).tobytes()], pa.binary())], names=["block"])

    return distinct.mapInArrow(run, "block binary")


def summed(blocks: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part``, an array of fixed size; each task adds up its own blocks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
                total = found if total is None else total + found
        if total is not None:
            values = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), values], names=["i", "value"])

    rows = blocks.mapInArrow(run, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V and the bidiagonal matrix B with X V = U B, for orthonormal U and V.

    ``product`` gives X'Xw and the squared length of Xw for a vector w, in one array. A step without length starts anew in a
    direction that no earlier one has, so repeated and zero singular values are found too.
    """
    draw = np.random.default_rng(0)
    right, back = np.zeros((dimensions, dimensions)), np.zeros((dimensions, dimensions))  # V, and X'U
    left = np.zeros((dimensions, dimensions))  # W with U = X W
    b = np.zeros((dimensions, dimensions))

    def apart(vector: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:, :k] @ (right[:, :k].T @ vector)
        return vector

    direction, largest = draw.standard_normal(dimensions), 0.0
    for k in range(dimensions):
        size = np.linalg.norm(direction)
        if size <= ROUNDING * largest:
            direction = apart(draw.standard_normal(dimensions), k)
            size = np.linalg.norm(direction)
        right[:, k] = direction / size
        step = right[:, k]
        for _ in range(2):  # the part of Xv along earlier left vectors is (X'U)'v
            along = back[:, :k].T @ step
            b[:k, k] += along
            step = step - left[:, :k] @ along
        found = product(step)
        alpha = np.sqrt(max(found[-1], 0.0))
        largest = max(largest, alpha)
        if alpha > ROUNDING * largest:
            b[k, k], left[:, k], back[:, k] = alpha, step / alpha, found[:-1] / alpha
        direction = apart(back[:, k], k + 1)
    return right, b


def fit_whitening(distinct: DataFrame, keep: int) -> Whitening | None:
    """Fit on ``x`` of ``distinct``, each vector once; None without vectors. At most ``keep`` components with any variance."""
    if not (first := distinct.select(F.size("x")).head()):
        return None
    dimensions = first[0]
    blocks = settle(packed(distinct.select("x")), "embeddings")

    def totals(x: np.ndarray) -> np.ndarray:
        exact = x if np.abs(x).max() < 1 << 24 else x.astype(object)  # squares of a block then fit a long
        return np.concatenate([[len(x)], exact.sum(0), (exact ** 2).sum(0)]).astype(object)

    n, *sums = map(int, summed(blocks, dimensions, totals, "decimal(38,0)"))
    sums, squares = np.array(sums[:dimensions], object), np.array(sums[dimensions:], object)
    mean = (sums / n).astype(float)

    def both(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        u = centred @ w
        return np.append(u @ centred, u @ u)

    right, b = bidiagonalise(lambda w: summed(blocks, dimensions, lambda x: both(x, w)), dimensions)
    _, sigma, turned = np.linalg.svd(b)
    keep = min(keep, int((sigma > ROUNDING * max(sigma[0], 1e-300)).sum()) if sigma[0] > 0 else 0)
    variance = float(sum(int(q) * n - int(s) ** 2 for q, s in zip(squares, sums)) / n / n)
    fit = Whitening(n, sums, (right @ turned.T)[:, :keep], sigma[:keep] / np.sqrt(n), sigma[:keep] ** 2 / n / variance if keep else sigma[:0])
    if keep:
        def spread(x: np.ndarray) -> np.ndarray:
            w = (x - mean) @ fit.components / fit.deviations
            return np.concatenate([w.sum(0), (w.T @ w).ravel()])

        found = summed(blocks, dimensions, spread) / n
        covariance = found[keep:].reshape(keep, keep) - np.outer(found[:keep], found[:keep])
        fit.identity_error = float(np.abs(covariance - np.eye(keep)).max())
    return fit


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", keep: int = 4) -> DataFrame:
    """Per usable row and component: key, component (from 1, by falling variance), n, deviation, whitened, explained, identity_error.

    Entries are first rounded down to whole steps of 1/256. Rows whose vector is null or has a null, NaN or infinite entry drop
    out, and so do rows of another length than most (the shorter one in a tie). The fit takes each different vector once, so
    copies do not weigh more: ``n`` counts these vectors, ``whitened`` has mean 0 and variance 1 over them in each component, and
    ``identity_error`` is the largest entry by which their covariance differs from the identity. ``deviation`` is the exact sum
    over dimensions of (n times the entry - the sum over vectors) squared; null if it does not fit a long. Components without
    variance give no rows. Repeated rows and null keys each give their rows; other columns are ignored.
    """
    usable = whole_steps(vectors.select(F.col(key).alias("_key"), F.col(column).alias("_vector")), "_vector").select("_key", "x")
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").head()
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = None
    if lengths and lengths["length"]:
        usable = usable.where(F.size("x") == lengths["length"])
        fit = fit_whitening(usable.select("x").distinct(), keep)
    if fit is None or not fit.components.size:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, sums, dimensions = (fit.sums / fit.n).astype(float), fit.sums, len(fit.sums)

    def deviation(x: np.ndarray) -> list[int | None]:
        rough = ((fit.n * (x - mean)) ** 2).sum(1)
        if rough.max(initial=0) < LARGEST / 4 and fit.n * float(np.abs(x).max(initial=0)) < LARGEST / 4:
            return ((fit.n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
        exact = ((fit.n * x.astype(object) - sums) ** 2).sum(1)
        return [int(d) if d <= LARGEST else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            found = (x - mean) @ fit.components / fit.deviations
            rows, m = found.shape
            each = np.repeat(np.arange(rows), m)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, m + 1), rows), pa.int32()), pa.array(np.full(rows * m, fit.n)),
                 pa.array(deviation(x), pa.int64()).take(pa.array(each)), pa.array(found.ravel()), pa.array(np.tile(fit.explained, rows)),
                 pa.array(np.full(rows * m, fit.identity_error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select(F.col("_key").cast("long").alias(key), "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
