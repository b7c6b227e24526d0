"""Per-client and per-card velocity features over trailing time frames.

Order within a key is (time, id). Frames end at the payment itself: a later
payment with the same timestamp is never counted.

Skew: a window partitioned by client alone would put a very busy client (or
card) on a single task. Every frame here is at most 24 hours long, so each
payment is placed in its own UTC-day bucket and copied once, as context, into
the next day's bucket. Windows then run per (key, day): a day's own payments
see the previous day through the context copies, and no task ever holds more
than two days of one key. Gaps longer than a day come from a small per-(key,
day) table of last payment times, whose size is bounded by the number of days
in the data, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import NO_GAP_SECONDS
from cardsentry.schemas import ROLLUP_MONEY

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US


def bucketed(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Each row once in its own day bucket and once as context in the next one."""
    us = F.unix_micros(F.col(ts))
    day = F.floor(us / F.lit(DAY_US)).cast("long")
    copies = F.array(F.struct(day.alias("_b"), F.lit(True).alias("_own")),
                     F.struct((day + 1).alias("_b"), F.lit(False).alias("_own")))
    return (df.filter(F.col(ts).isNotNull())
            .withColumn("_us", us)
            .select("*", F.inline(copies)))


def _previous_day_last(df: DataFrame, key: str, ts: str) -> DataFrame:
    """For each (key, day) with payments: the last payment time before that day."""
    us = F.unix_micros(F.col(ts))
    days = (df.filter(F.col(ts).isNotNull())
            .groupBy(key, F.floor(us / F.lit(DAY_US)).cast("long").alias("_b"))
            .agg(F.max(us).alias("_day_last")))
    w = Window.partitionBy(key).orderBy("_b")
    return days.select(key, "_b", F.lag("_day_last").over(w).alias("_prev_day_last"))


def _later_peers(agg: Column, key: str) -> Column:
    """The aggregate over same-time rows that come after this one in id order."""
    w = (Window.partitionBy(key, "_b", "_us").orderBy("id")
         .rowsBetween(1, Window.unboundedFollowing))
    return agg.over(w)


def _gap_seconds(prev_us: Column) -> Column:
    return F.floor((F.col("_us") - prev_us) / F.lit(SECOND_US)).cast("long")


def client_velocity(payments: DataFrame, key: str = "client_id", ts: str = "payment_time",
                    amount: str = "amount", serving: bool = False) -> DataFrame:
    """Gap since the previous payment, payments in 24 hours and amount in the last hour.

    Default: the hour is (t - 1h, t] over absolute amounts and the gap is the
    true gap. ``serving=True`` gives the live scorer's variant: the hour is
    [t - 1h, t] over signed amounts, and a gap of 24 hours or more reads as no
    previous payment.
    """
    b = bucketed(payments.select("id", key, ts, amount), key, ts)
    part = Window.partitionBy(key, "_b")
    ordered = part.orderBy("_us", "id")
    day_frame = part.orderBy("_us").rangeBetween(-(DAY_US - 1), 0)
    hour_start = -HOUR_US if serving else -(HOUR_US - 1)
    hour_frame = part.orderBy("_us").rangeBetween(hour_start, 0)
    value = F.col(amount) if serving else F.abs(F.col(amount))
    counted = F.count(amount)
    summed = F.sum(value)
    feats = b.select(
        "id", key, ts, "_b", "_own", "_us",
        F.lag("_us").over(ordered).alias("_prev_us"),
        (counted.over(day_frame) - F.coalesce(_later_peers(counted, key), F.lit(0))).alias("count_24h"),
        (F.coalesce(summed.over(hour_frame), F.lit(0))
         - F.coalesce(_later_peers(summed, key), F.lit(0))).alias("_sum_1h"))
    own = feats.filter("_own")
    if serving:
        gap = _gap_seconds(F.col("_prev_us"))
        diff = F.when(F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") >= DAY_US),
                      F.lit(NO_GAP_SECONDS)).otherwise(gap)
    else:
        own = own.join(_previous_day_last(payments, key, ts), [key, "_b"], "left")
        prev = F.coalesce(F.col("_prev_us"), F.col("_prev_day_last"))
        diff = F.when(prev.isNull(), F.lit(NO_GAP_SECONDS)).otherwise(_gap_seconds(prev))
    return own.select("id", key, diff.cast("long").alias("time_diff_seconds"),
                      F.col("count_24h").cast("long"),
                      F.col("_sum_1h").cast(ROLLUP_MONEY).alias("sum_amt_1h"))


def card_velocity(payments: DataFrame, key: str = "card_id", ts: str = "payment_time",
                  amount: str = "amount") -> DataFrame:
    """Gap since the card's previous tie group and its payments in 24 hours.

    Payments of one card at the same time form a tie group and share values:
    the gap is to the previous group's time (999999 for the first) and the
    count is 1 plus the non-NULL-amount payments of earlier groups within 24
    hours.
    """
    b = bucketed(payments.select("id", key, ts, amount), key, ts)
    part = Window.partitionBy(key, "_b")
    earlier = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    day_before = part.orderBy("_us").rangeBetween(-(DAY_US - 1), -1)
    feats = b.select(
        "id", key, "_b", "_own", "_us",
        F.max("_us").over(earlier).alias("_prev_us"),
        (F.coalesce(F.count(amount).over(day_before), F.lit(0)) + 1).alias("card_count_24h"))
    own = feats.filter("_own").join(_previous_day_last(payments, key, ts), [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev_us"), F.col("_prev_day_last"))
    diff = F.when(prev.isNull(), F.lit(NO_GAP_SECONDS)).otherwise(_gap_seconds(prev))
    return own.select("id", key, diff.cast("long").alias("card_time_diff_seconds"),
                      F.col("card_count_24h").cast("long"))
