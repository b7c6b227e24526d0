"""Table profiles and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """Rows and non-NULL values per column, in one aggregate pass then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}")
                                                 for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null_count"))
                     for i, c in enumerate(df.columns)])
    long = wide.select(F.col("_rows").alias("row_count"), F.inline(rows))
    share = F.when(F.col("row_count") == 0, F.lit(None)).otherwise(
        1.0 - F.col("non_null_count") / F.col("row_count"))
    return long.select("column_name", "row_count", "non_null_count", share.cast("double").alias("null_share"))


def class_balance(labelled: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Positives, negatives, fraud rate and negatives per positive."""
    agg = labelled.agg(F.count_if(F.col(label) == 1).alias("positives"),
                       F.count_if(F.col(label) == 0).alias("negatives"))
    total = F.col("positives") + F.col("negatives")
    return agg.select(
        "positives", "negatives",
        F.when(total == 0, F.lit(None)).otherwise(F.col("positives") / total).cast("double").alias("fraud_rate"),
        F.when(F.col("positives") == 0, F.lit(None)).otherwise(F.col("negatives") / F.col("positives"))
        .cast("double").alias("neg_per_pos"))


def class_weights(labelled: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Positive and negative weights per mode: 'ratio' (q/p, 1) and 'balanced' (n/2p, n/2q)."""
    agg = labelled.agg(F.count_if(F.col(label) == 1).alias("p"),
                       F.count_if(F.col(label) == 0).alias("q"))
    n = F.col("p") + F.col("q")

    def div(a, b):
        return F.when(b == 0, F.lit(None)).otherwise(a / b).cast("double")

    rows = F.array(
        F.struct(F.lit("ratio").alias("mode"), div(F.col("q"), F.col("p")).alias("positive_weight"),
                 F.lit(1.0).alias("negative_weight")),
        F.struct(F.lit("balanced").alias("mode"), div(n, 2 * F.col("p")).alias("positive_weight"),
                 div(n, 2 * F.col("q")).alias("negative_weight")))
    return agg.select(F.inline(rows))


def numeric_columns(df: DataFrame, keep: list[str] = ("id", "is_fraud")) -> DataFrame:
    """Only the numeric feature columns (plus the ``keep`` columns), for numeric-only learners."""
    from pyspark.sql.types import NumericType
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keep]
    return df.select(*[c for c in keep if c in df.columns], *numeric)


def preview(df: DataFrame, n: int = 5, order: str = "id") -> DataFrame:
    """The first ``n`` rows of a prepared table by ``order`` (a top-n, not a sample)."""
    return df.orderBy(order).limit(n)


def stamp_processing_time(df: DataFrame, column: str = "order_time", zone: str = "UTC") -> DataFrame:
    """Overwrite ``column`` with the processing wall clock of ``zone``; the event time is kept apart."""
    from cardsentry.functions import local_wall_clock
    return df.withColumn(f"event_{column}", F.col(column)).withColumn(column, local_wall_clock(zone))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Per column: row_count, non_null_count and distinct_count, the exact number of different non-NULL values.

    All columns are counted in one shuffle: rows become (column, value) pairs, and equal pairs are combined before they move.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null_count"),
        F.count("value").alias("distinct_count"))
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")  # an empty table has columns too
    return every.join(counts, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "non_null_count", "distinct_count")])
