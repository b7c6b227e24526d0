"""Cases of attacked cards, kept current while scored payments stream in.

A streaming aggregate holds the first delivery of each payment, so repeats change nothing however late they come. Each
micro-batch stores the flagged payments it brought and then the cases of their cards anew; a retried batch replaces its own
folders. Readers take the newest cases of each card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.streaming.ledger import judged, ledger_rows
from cardsentry.streaming.sinks import newest_per_key, read_batches, write_batch

FLAGGED_BATCH = ("id long, card_id long, order_time timestamp, amount decimal(10,2), is_fraud boolean, is_severe_fraud boolean, "
                 "batch string")
CASE = ["first_time", "last_time", "payments", "severe", "amount"]
CASE_BATCH = ("card_id long, first_time timestamp, last_time timestamp, payments long, severe long, amount decimal(18,2), "
              "batch string")
DAY_US = 86_400_000_000


def fraud_cases(flagged: DataFrame) -> DataFrame:
    """One row per case: flagged payments of a card, each less than 24 hours after the one before.

    Payments of one UTC day always belong together. So they are added up by card and day first, and only these few rows of a
    card are laid in order. Payments without a time are left out.
    """
    days = flagged.where(F.col("order_time").isNotNull()).groupBy("card_id", F.to_date("order_time").alias("_day")).agg(
        F.min("order_time").alias("first_time"), F.max("order_time").alias("last_time"), F.count(F.lit(1)).alias("payments"),
        F.count_if("is_severe_fraud").alias("severe"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    order = Window.partitionBy("card_id").orderBy("_day")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(order))
    numbered = days.withColumn("_new", F.coalesce(pause >= DAY_US, F.lit(True)).cast("int")).withColumn("_case", F.sum("_new").over(order))
    return numbered.groupBy("card_id", "_case").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("payments").alias("payments"),
        F.sum("severe").alias("severe"), F.sum("amount").cast("decimal(18,2)").alias("amount")).drop("_case")


def first_deliveries(decoded: DataFrame, cardholders: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """A streaming aggregate of the payments that the ledger accepts: the first delivery of each id, and how many there were."""
    accepted = judged(ledger_rows(decoded), cardholders, cards, merchants).where("outcome = 'ledger'")
    value = F.struct("card_id", "order_time", "amount", "is_fraud", "is_severe_fraud")
    return accepted.groupBy("id").agg(F.min_by(value, F.col("arrival")).alias("_v"), F.count(F.lit(1)).alias("deliveries")).select(
        "id", "_v.*", "deliveries")


def case_writer(root: str):
    """A foreachBatch writer for ``first_deliveries`` in update mode."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A payment delivered more than once may have been flagged by a delivery that turned out not to be the first.
        changed = batch.where("is_fraud or deliveries > 1").drop("deliveries")
        write_batch(changed, f"{root}/flagged", batch_id)
        stored = read_batches(spark, f"{root}/flagged", FLAGGED_BATCH).where(F.col("batch") <= batch_id).persist()
        try:
            ids = stored.where(F.col("batch") == batch_id).select("id")
            touched = stored.join(ids, "id", "left_semi").select("card_id").distinct()
            current = newest_per_key(stored, ["id"]).where("is_fraud").join(touched, "card_id", "left_semi")
            # A card that has no case any more keeps one row without times, which replaces its earlier cases.
            write_batch(touched.join(fraud_cases(current), "card_id", "left"), f"{root}/cases", batch_id)
        finally:  # a retry in this session must not find the rows of a batch that it writes anew
            stored.unpersist()
    return write


def current_cases(spark: SparkSession, root: str) -> DataFrame:
    """The cases as of the last finished batch."""
    stored = read_batches(spark, f"{root}/cases", CASE_BATCH)
    newest = stored.groupBy("card_id").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["card_id", "batch"], "left_semi").where("first_time is not null").select("card_id", *CASE)
