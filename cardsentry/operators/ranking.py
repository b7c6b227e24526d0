"""Running totals in score order without funnelling a group into one task.

A window ordered over a whole model's scores would put every row of that
model on one task. Instead the points are cut into contiguous score ranges
(boundaries from an approximate quantile sketch), each range is totalled,
the totals of all higher ranges are turned into an offset with a window over
the small per-range table, and the running sum continues inside each range.
The result is exact whatever the boundaries are; the boundaries only balance
the work.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 512


def score_ranges(df: DataFrame, col: str, ranges: int = DEFAULT_RANGES,
                 rel_error: float = 1e-3) -> list[float]:
    """Strictly increasing split points covering the whole real line; at least two ranges, as a bucketizer needs."""
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.approxQuantile(col, probs, rel_error) if ranges > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None}) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def descending_running_sums(points: DataFrame, group: list[str], order: str,
                            measures: list[str], ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``cum_<m>``: the sum of ``m`` over rows of the group with ``order`` >= this row's.

    ``points`` must hold one row per (group, order) value, e.g. after grouping
    by distinct score, so equal values are already one point.
    """
    splits = score_ranges(points, order, ranges)
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_range",
                          handleInvalid="keep").transform(points)
    totals = bucketed.groupBy(*group, "_range").agg(
        *[F.sum(m).alias(f"_tot_{m}") for m in measures])
    higher = Window.partitionBy(*group).orderBy(F.col("_range").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_range", *[
        F.coalesce(F.sum(f"_tot_{m}").over(higher), F.lit(0)).alias(f"_off_{m}")
        for m in measures])
    inside = Window.partitionBy(*group, "_range").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_off = bucketed.join(offsets, [*group, "_range"], "left")
    return with_off.select(
        *points.columns,
        *[(F.sum(m).over(inside) + F.col(f"_off_{m}")).alias(f"cum_{m}") for m in measures])
