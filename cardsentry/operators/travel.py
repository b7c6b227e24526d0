"""Cards that move between regions faster than their holders could."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quick_moves(payments: DataFrame) -> DataFrame:
    """Payments less than an hour after the card's previous one and in another region, with that one's id and region.

    ``payments`` has ``id``, ``card_id``, ``payment_time`` and ``region``; a card's payments are ordered by time, then id.
    ``seconds`` is the time between the two. A busy card is split by day: payments of a day's last hour are also laid before
    those of the next day, so the previous payment is always at hand if it counts.
    """
    day, soon = F.to_date("payment_time"), F.to_date(F.col("payment_time") + F.expr("interval 1 hour"))
    daily = payments.where("card_id is not null").withColumn("_day", F.explode(F.array_distinct(F.array(day, soon))))
    order = Window.partitionBy("card_id", "_day").orderBy("payment_time", "id")
    before = F.lag(F.struct("id", "region", "payment_time")).over(order)
    gap = F.unix_micros("payment_time") - F.unix_micros("_before.payment_time")
    found = daily.withColumn("_before", before).where((F.col("_day") == day) & (gap < 3_600_000_000) & (F.col("region") != F.col("_before.region")))
    return found.select("id", "card_id", "payment_time", "region", F.col("_before.id").alias("previous_id"),
                        F.col("_before.region").alias("previous_region"), F.floor(gap / 1_000_000).cast("long").alias("seconds"))
