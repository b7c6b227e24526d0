"""Fraud probabilities from model scores, by isotonic regression.

The best rising step function pools neighbouring scores whose fraud shares fall. Contiguous score ranges are pooled in
parallel first. Every step of the whole function is made of whole steps of the ranges, so a second pass over the steps
alone finishes each model, and the result doesn't depend on where the ranges were cut.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.ranking import DEFAULT_RANGES, score_ranges
from cardsentry.session import cut_lineage


def pool_neighbours(payments: list[int], frauds: list[int]) -> list[int]:
    """For each entry, the index of the first entry of its step; shares are compared as exact fractions."""
    steps: list[list[int]] = []  # first entry, payments, frauds
    for i, (n, f) in enumerate(zip(payments, frauds)):
        first = i
        while steps and steps[-1][2] * n >= f * steps[-1][1]:
            first, more, bad = steps.pop()
            n, f = n + more, f + bad
        steps.append([first, n, f])
    ends = [s[0] for s in steps[1:]] + [len(payments)]
    return [s[0] for s, end in zip(steps, ends) for _ in range(s[0], end)]


def _pooled(points: DataFrame, group: list[str], order: str, step: str) -> DataFrame:
    """``points`` with column ``step``: the lowest ``order`` value of the step that each row belongs to within its group."""
    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        firsts = pool_neighbours(rows["payments"].tolist(), rows["frauds"].tolist())
        return rows.assign(**{step: rows[order].to_numpy()[firsts]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields)
    return points.groupBy(*group).applyInPandas(pool, f"{schema}, `{step}` double")


def isotonic_probabilities(scored: DataFrame, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Per model and distinct score: its payments and frauds, and the fraud probability that the score stands for.

    ``scored`` has ``model_name``, ``score`` without NULL and NaN, and a 0/1 ``label``. The probability never falls as the
    score rises, and has the least squared error against the labels among all such functions.
    """
    points = cut_lineage(scored.groupBy("model_name", "score").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("label") == 1).alias("frauds")))
    ranged = Bucketizer(splits=score_ranges(points, "score", ranges), inputCol="score", outputCol="_range").transform(points)
    local = cut_lineage(_pooled(ranged, ["model_name", "_range"], "score", "_part").drop("_range"))
    parts = local.groupBy("model_name", "_part").agg(F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds"))
    steps = _pooled(parts, ["model_name"], "_part", "_step")
    totals = steps.groupBy("model_name", "_step").agg((F.sum("frauds") / F.sum("payments")).alias("probability"))
    found = steps.select("model_name", "_part", "_step").join(totals, ["model_name", "_step"]).drop("_step")
    return local.join(found, ["model_name", "_part"]).select("model_name", "score", "payments", "frauds", "probability")
