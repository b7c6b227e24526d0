"""How far two tables' distributions lie apart, per feature."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.ranking import descending_running_sums
from cardsentry.session import cut_lineage


def _points(history: DataFrame, live: DataFrame, names: list[str], kind: str) -> DataFrame:
    """For each feature and value, how many rows of each side have it."""
    def values(df: DataFrame, side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast(kind).alias("value")) for n in names])
        return df.select(F.inline(pairs)).withColumn("_side", F.lit(side))

    return values(history, 0).unionByName(values(live, 1)).groupBy("feature", "value").agg(
        F.count_if(F.col("_side") == 0).alias("history"), F.count_if(F.col("_side") == 1).alias("live"))


def distribution_drift(history: DataFrame, live: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """Per feature: history_mean, live_mean and drift, from 0 (same distribution) to 1 (no overlap).

    For numbers, drift is the largest difference between the two shares of rows at or below any value; for categories, half
    the sum of differences between the shares of each category, NULL being one. Means are NULL for categories, and drift is
    NULL when a side has no rows. NULL numbers are not expected.

    Rows are first counted by value. The shares then come from running sums over ranges of values, so no task holds a feature.
    """
    points = cut_lineage(_points(history, live, numbers, "double"))
    sizes = points.groupBy("feature").agg(F.sum("history").alias("_h"), F.sum("live").alias("_l"),
                                          F.sum(F.col("value") * F.col("history")).alias("_hv"), F.sum(F.col("value") * F.col("live")).alias("_lv"))
    apart = lambda h, l: F.abs(F.try_divide(F.col(h), F.col("_h")) - F.try_divide(F.col(l), F.col("_l")))
    running = descending_running_sums(points, ["feature"], "value", ["history", "live"]).join(sizes, "feature")
    number = running.groupBy("feature").agg(
        F.first(F.try_divide("_hv", "_h")).alias("history_mean"), F.first(F.try_divide("_lv", "_l")).alias("live_mean"),
        F.max(apart("cum_history", "cum_live")).alias("drift"))
    counts = cut_lineage(_points(history, live, categories, "string"))
    sizes = counts.groupBy("feature").agg(F.sum("history").alias("_h"), F.sum("live").alias("_l"))
    none = F.lit(None).cast("double")
    category = counts.join(sizes, "feature").groupBy("feature").agg(
        none.alias("history_mean"), none.alias("live_mean"), (F.sum(apart("history", "live")) / 2).alias("drift"))
    every = history.sparkSession.createDataFrame([(n,) for n in numbers + categories], "feature string")
    return every.join(reduce(DataFrame.unionByName, [number, category]), "feature", "left")
