"""Both thresholds of the block-or-challenge cascade, chosen together.

Lowering the blocking threshold catches more frauds and leaves fewer payments to challenge. So for every recall target the
best pair blocks at the lowest threshold that is precise enough, and only the challenge threshold is left to search. That
turns the search over all pairs into two running sums over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.evaluation import RECALL_TARGETS
from cardsentry.operators.ranking import descending_running_sums
from cardsentry.session import cut_lineage

CHOICE = ("target_recall double, tier1_threshold double, tier2_threshold double, blocked long, blocked_frauds long, "
          "challenged long, challenged_frauds long")


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def choose_thresholds(payments: DataFrame, precision: float = 0.99, recalls: list[float] = RECALL_TARGETS) -> DataFrame:
    """Per recall target, the pair of thresholds that challenges the fewest innocents, with what it blocks and challenges.

    ``payments`` has one row per payment with ``p1``, ``p2`` and a 0/1 ``label``. Among the blocked, at least ``precision``
    must be frauds. Equally good pairs go to the lowest blocking threshold, then to the lowest challenge threshold. A target
    that no pair meets gets no row. A NULL or NaN score reaches no threshold.
    """
    rows = cut_lineage(payments.select("p1", "p2", (F.col("label") == 1).cast("long").alias("fraud")))
    first = rows.where(_usable("p1")).groupBy("p1").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("f"))
    blocking = descending_running_sums(first, [], "p1", ["n", "f"]).where(F.col("cum_f") / F.col("cum_n") >= precision)
    lowest = blocking.agg(F.min(F.struct("p1", "cum_n", "cum_f")).alias("b")).first().b
    if lowest is None:
        return rows.sparkSession.createDataFrame([], CHOICE)
    frauds = rows.agg(F.sum("fraud")).first()[0]
    # Scores of blocked payments are thresholds too, but these payments are not challenged.
    left = (~F.coalesce(_usable("p1") & (F.col("p1") >= lowest.p1), F.lit(False))).cast("long")
    second = rows.where(_usable("p2")).groupBy("p2").agg(F.sum(left).alias("n"), F.sum(left * F.col("fraud")).alias("f"))
    curve = descending_running_sums(second, [], "p2", ["n", "f"])
    pair = F.struct((F.col("cum_n") - F.col("cum_f")).alias("innocents"), "p2", "cum_n", "cum_f")
    caught = (F.lit(lowest.cum_f) + F.col("cum_f")) / F.lit(frauds)
    best = curve.agg(*[F.min(F.when(caught >= r, pair)).alias(f"_{i}") for i, r in enumerate(recalls)])
    found = best.select(F.inline(F.array(*[F.struct(F.lit(float(r)).alias("target_recall"), F.col(f"_{i}").alias("c"))
                                           for i, r in enumerate(recalls)]))).where("c is not null")
    return found.select(
        "target_recall", F.lit(lowest.p1).alias("tier1_threshold"), F.col("c.p2").alias("tier2_threshold"),
        F.lit(lowest.cum_n).cast("long").alias("blocked"), F.lit(lowest.cum_f).cast("long").alias("blocked_frauds"),
        F.col("c.cum_n").alias("challenged"), F.col("c.cum_f").alias("challenged_frauds"))
