"""Sampling jobs: stratified split, undersampling, out-of-fold encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import encoders, sampling
from cardsentry.plans.inputs import LABELLED_PAYMENTS_SQL_CTE, Inputs
from cardsentry.session import scoped_dir
from cardsentry.sources.sinks import write_table


def split_rows(src: Inputs) -> DataFrame:
    return sampling.stratified_split(src.labelled.select("id", "is_fraud"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 class-preserving split of labelled payments, reproducible by seed 42."""
    return split_rows(Inputs(spark, data_dir)).select("id", "is_fraud", "split")


def undersample_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training fraud and ten non-frauds per fraud, drawn by seed 42."""
    train = split_rows(Inputs(spark, data_dir)).filter(F.col("split") == "train").select("id", "is_fraud")
    return sampling.undersample(train)


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold out-of-fold category fraud rates for training rows.

    The full-train encoding table, used to score new payments, is written alongside.
    """
    src = Inputs(spark, data_dir)
    train_ids = split_rows(src).filter(F.col("split") == "train").select("id")
    train = src.labelled.join(train_ids, "id", "left_semi")
    write_table(encoders.fit_target_encoding(train),
                scoped_dir(spark, "tables", "train_target_encodings", source=data_dir))
    folded = sampling.assign_folds(train)
    rates = encoders.out_of_fold_rates(folded)
    return rates.select("id", "fold", "mcc_rate", "state_rate", "zip_rate")


# Reference SQL (DuckDB): the same md5 draws.
SPLIT_SQL = LABELLED_PAYMENTS_SQL_CTE + """,
ranked AS (
  SELECT id, is_fraud,
         row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42:split:' || CAST(id AS VARCHAR)), id) AS rk,
         count(*) OVER (PARTITION BY is_fraud) AS n
  FROM labelled
),
split AS (
  SELECT id, is_fraud, CASE WHEN rk <= (8 * n + 5) // 10 THEN 'train' ELSE 'test' END AS split FROM ranked
)"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_SQL + " SELECT id, is_fraud, split FROM split"

UNDERSAMPLE_TRAINING_SQL = "WITH " + SPLIT_SQL + """,
train AS (SELECT id, is_fraud FROM split WHERE split = 'train'),
neg AS (
  SELECT id, is_fraud,
         row_number() OVER (ORDER BY md5('42:undersample:' || CAST(id AS VARCHAR)), id) AS rk
  FROM train WHERE is_fraud = 0
)
SELECT id, is_fraud FROM train WHERE is_fraud = 1
UNION ALL
SELECT id, is_fraud FROM neg WHERE rk <= 10 * (SELECT count(*) FROM train WHERE is_fraud = 1)"""

OUT_OF_FOLD_TARGET_ENCODING_SQL = "WITH " + SPLIT_SQL + """,
train AS (SELECT l.* FROM labelled l JOIN split s ON s.id = l.id WHERE s.split = 'train'),
folded AS (
  SELECT *, ((row_number() OVER (ORDER BY md5('42:fold:' || CAST(id AS VARCHAR)), id) - 1) % 5)::INTEGER AS fold,
         CAST(CAST(mcc AS BIGINT) AS VARCHAR) AS c_mcc, coalesce(merchant_state, 'Online') AS c_state,
         CAST(CAST(zip AS BIGINT) AS VARCHAR) AS c_zip
  FROM train
)
SELECT a.id, a.fold,
  coalesce((SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold AND b.c_mcc = a.c_mcc),
           (SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold))::DOUBLE AS mcc_rate,
  coalesce((SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold AND b.c_state = a.c_state),
           (SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold))::DOUBLE AS state_rate,
  coalesce((SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold AND b.c_zip = a.c_zip),
           (SELECT avg(b.is_fraud) FROM folded b WHERE b.fold <> a.fold))::DOUBLE AS zip_rate
FROM folded a"""
