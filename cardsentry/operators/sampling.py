"""Reproducible stratified splits, undersampling and fold assignment.

Every draw is a cut on a rank by ``md5(seed:salt:id)``: the same seed and ids
give the same rows whatever the partitioning, and a SQL engine with md5 can
draw the same rows. Ranks within a class are exact but never computed on one
task: rows are bucketed by the first hex digits of the hash (contiguous in
hash order), buckets are counted, each bucket's offset is a running sum over
the small count table, and rows are numbered inside their bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
BUCKET_HEX_DIGITS = 3


def draw_key(seed: int, salt: str, id_col: str = "id") -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(id_col).cast("string")))


def ranked(df: DataFrame, group: list[str], seed: int = SEED, salt: str = "split",
           id_col: str = "id") -> DataFrame:
    """Add ``_rank`` (1-based, by hash then id, within ``group``) and ``_group_n``."""
    keyed = (df.withColumn("_h", draw_key(seed, salt, id_col))
             .withColumn("_hb", F.substring("_h", 1, BUCKET_HEX_DIGITS)))
    counts = keyed.groupBy(*group, "_hb").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*group).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(*group, "_hb", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bn").over(whole).alias("_group_n"))
    inside = Window.partitionBy(*group, "_hb").orderBy("_h", id_col)
    out = keyed.join(F.broadcast(offsets), [*group, "_hb"], "left")  # at most 4,096 rows a group
    return out.withColumn("_rank", F.row_number().over(inside) + F.col("_off")).drop("_h", "_hb", "_bn", "_off")


def rounded_share(n: Column, numerator: int, denominator: int) -> Column:
    """round(n * numerator / denominator) with halves rounded up, in exact integers."""
    return F.floor((2 * numerator * n + denominator) / (2 * denominator)).cast("long")


def stratified_split(df: DataFrame, label: str = "is_fraud", seed: int = SEED,
                     cuts: list[tuple[str, int, int]] = (("train", 4, 5),),
                     rest: str = "test", salt: str = "split") -> DataFrame:
    """Class-preserving split: in each class of n rows, the first round(n * share) go to each part.

    ``cuts`` gives cumulative shares as fractions, e.g. 60/20/20 is
    ``[("train", 3, 5), ("validation", 4, 5)]`` with ``rest='test'``.
    """
    r = ranked(df, [label], seed, salt)
    split = None
    for name, num, den in cuts:
        cond = F.col("_rank") <= rounded_share(F.col("_group_n"), num, den)
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    return r.withColumn("split", split.otherwise(F.lit(rest))).drop("_rank", "_group_n")


def undersample(train: DataFrame, label: str = "is_fraud", ratio: int = 10,
                seed: int = SEED) -> DataFrame:
    """Every positive plus min(ratio * positives, negatives) negatives, drawn by hash rank.

    The positive count is read once as a number; the cut is then a filter.
    """
    positives = train.agg(F.count_if(F.col(label) == 1).alias("f")).first()["f"]
    negatives = ranked(train.filter(F.col(label) == 0), [label], seed, "undersample")
    kept = negatives.filter(F.col("_rank") <= F.lit(ratio * positives)).select(*train.columns)
    return train.filter(F.col(label) == 1).unionByName(kept)


def assign_folds(df: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Fold 0..folds-1 from the hash rank, so every fold is non-empty when n >= folds."""
    r = ranked(df.withColumn("_all", F.lit(0)), ["_all"], seed, "fold")
    return r.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank", "_group_n", "_all")
