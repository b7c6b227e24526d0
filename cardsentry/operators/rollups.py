"""Per-merchant tumbling-window rollups.

Windows are aligned to UTC midnight (the session zone is UTC). Aggregates are
plain sums and counts, so Spark combines them map-side before the shuffle: a
merchant holding a large share of payments costs one partial row per task,
not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import ROLLUP_MONEY

# Grain name -> (date_trunc unit, window length).
GRAINS = {"1m": ("minute", "INTERVAL 1 MINUTE"),
          "1h": ("hour", "INTERVAL 1 HOUR"),
          "1d": ("day", "INTERVAL 1 DAY")}


def window_start(ts, grain: str) -> Column:
    unit, _ = GRAINS[grain]
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def window_end(start: Column, grain: str) -> Column:
    _, length = GRAINS[grain]
    return start + F.expr(length)


def money_sum(col: str) -> Column:
    """Sum of a money column as decimal(18,2); 0 when every value is NULL."""
    return F.coalesce(F.sum(F.col(col).cast(ROLLUP_MONEY)),
                      F.lit(0).cast(ROLLUP_MONEY)).cast(ROLLUP_MONEY)


def merchant_rollup(df: DataFrame, ts: str, grain: str, measures: dict[str, Column],
                    merchant: str = "merchant_id") -> DataFrame:
    """One row per window and merchant with the given aggregate measures."""
    start = window_start(ts, grain)
    grouped = (df.withColumn("window_start", start)
               .groupBy("window_start", merchant)
               .agg(*[expr.alias(name) for name, expr in measures.items()]))
    return grouped.select("window_start", window_end(F.col("window_start"), grain)
                          .alias("window_end"), merchant, *measures.keys())


def reroll(hourly: DataFrame, grain: str, additive: list[str],
           merchant: str = "merchant_id") -> DataFrame:
    """Coarser windows from finer ones by summing additive measures."""
    coarse = window_start("window_start", grain)
    grouped = (hourly.withColumn("window_start", coarse)
               .groupBy("window_start", merchant)
               .agg(*[F.sum(c).alias(c) for c in additive]))
    return grouped.select("window_start", window_end(F.col("window_start"), grain)
                          .alias("window_end"), merchant, *additive)
