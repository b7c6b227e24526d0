"""Which live velocity values differ from the batch definition because payments arrived late.

A payment's live values cover the payments delivered before it; its batch values cover all. They can only differ where
a payment that comes earlier in time was delivered later. Such a payment lies in the same time frame that the value is
taken over, so the latest delivery number within the frame tells whether there is one. No pairs are formed, and a busy
client is spread over its days as in the velocity features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import NO_GAP_SECONDS
from cardsentry.operators.velocity import DAY_US, HOUR_US, SECOND_US, bucketed


def velocity_changes(payments: DataFrame) -> DataFrame:
    """Per payment: id, client_id and the 0/1 columns late, gap_changed, count_changed and sum_changed.

    ``payments`` has id, client_id, event_time, amount and ``delivery``, a number that rises with every delivery. A payment
    is late when its client has an earlier delivery with a later event time.
    """
    rows = bucketed(payments.select("id", "client_id", "event_time", "amount", "delivery"), "client_id", "event_time")
    bucket = Window.partitionBy("client_id", "_b")
    tied = Window.partitionBy("client_id", "_b", "_us").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("_us", "id", "delivery")

    def newest(counted, span: int):
        """The latest delivery among counted payments before this one in (time, id) order, up to ``span`` back."""
        number = F.when(counted, F.col("delivery"))
        return F.greatest(F.max(number).over(bucket.orderBy("_us").rangeBetween(1 - span, -1)), F.max(number).over(tied))

    found = rows.select(
        "id", "client_id", "_b", "_own", "_us", "delivery",
        F.lag(place).over(bucket.orderBy("_us", "id")).alias("_before"),
        newest(F.col("amount").isNotNull(), DAY_US).alias("_counted"),
        newest(F.round(F.abs(F.col("amount")) * 100) > 0, HOUR_US).alias("_summed"),
        F.min("delivery").over(bucket.orderBy("_us").rangeBetween(1, Window.unboundedFollowing)).alias("_later")).where("_own")
    # What lies beyond the day before comes from one row per client and day.
    days = rows.where("_own").groupBy("client_id", "_b").agg(F.max(place).alias("_last"), F.min("delivery").alias("_first"))
    by_day = Window.partitionBy("client_id").orderBy("_b")
    days = days.select("client_id", "_b", F.lag("_last").over(by_day).alias("_day_before"),
                       F.min("_first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("_days_later"))
    found = found.join(days, ["client_id", "_b"]).withColumn("_before", F.coalesce("_before", "_day_before"))
    own = F.col("delivery")
    flags = found.select(
        "id", "client_id", "_us", "delivery", "_before", F.coalesce(F.least("_later", "_days_later") < own, F.lit(False)).alias("late"),
        F.coalesce(F.col("_counted") > own, F.lit(False)).alias("count_changed"),
        F.coalesce(F.col("_summed") > own, F.lit(False)).alias("sum_changed"),
        F.coalesce(F.col("_before.delivery") > own, F.lit(False)).alias("_overtaken"))
    same = _same_gap(flags.where("_overtaken"), payments)
    out = flags.join(same, "id", "left")
    changed = F.col("_overtaken") & F.col("_same").isNull()
    return out.select("id", "client_id", *[c.cast("int").alias(n) for n, c in (
        ("late", F.col("late")), ("gap_changed", changed), ("count_changed", F.col("count_changed")), ("sum_changed", F.col("sum_changed")))])


def _same_gap(overtaken: DataFrame, payments: DataFrame) -> DataFrame:
    """Ids whose gap has the same whole seconds although the payment before them was delivered later.

    Then another payment, delivered in time, lies in the same second before them. That second touches two clock seconds at
    most, so client and clock second find it.
    """
    gap = F.floor((F.col("_us") - F.col("_before._us")) / SECOND_US).cast("long")
    start = F.col("_us") - (gap + 1) * SECOND_US + 1
    second = lambda us: F.floor(us / SECOND_US).cast("long")
    band = overtaken.select("id", "client_id", "_us", "delivery", start.alias("_start"), gap.alias("_gap"), F.explode(
        F.array_distinct(F.array(second(start), second(F.col("_before._us"))))).alias("_second"))
    us = F.unix_micros("event_time")
    others = payments.where(F.col("event_time").isNotNull()).select(
        "client_id", F.col("id").alias("_id"), us.alias("_at"), F.col("delivery").alias("_delivery"), second(us).alias("_second"))
    near = band.join(others, ["client_id", "_second"]).where(
        (F.col("_delivery") < F.col("delivery")) & (F.col("_at") >= F.col("_start")) & (F.struct("_at", "_id") < F.struct("_us", "id")))
    # A first payment's live gap reads as NO_GAP_SECONDS, which a true gap may equal.
    equal = band.where(F.col("_gap") == NO_GAP_SECONDS).join(others.select("client_id", "_delivery", "_at", "_id"), "client_id", "left").groupBy("id").agg(
        F.count_if((F.col("_delivery") < F.col("delivery")) & (F.struct("_at", "_id") < F.struct("_us", "id"))).alias("_n")).where("_n = 0")
    return near.select("id").unionByName(equal.select("id")).distinct().withColumn("_same", F.lit(1))
