"""Dashboard rollups over the payment history file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import enrich
from cardsentry.operators.rollups import merchant_rollup, money_sum, reroll
from cardsentry.plans.inputs import (TYPED_CARDS_SQL, TYPED_LABELS_SQL, TYPED_PAYMENTS_SQL,
                                     Inputs)
from cardsentry.session import scoped_dir
from cardsentry.sources.sinks import write_table


def merchant_rejects(payments: DataFrame, cardholders: DataFrame, cards: DataFrame,
                     merchants: DataFrame, grain: str = "1h") -> DataFrame:
    """Per merchant and window: payments, signed amount, accepted and rejected counts.

    A payment is rejected when any of its client, card or merchant is missing
    from the loaded dimensions, or it carries an error.
    """
    looked = enrich.lookup_dimensions(
        payments.filter(F.col("payment_time").isNotNull())
        .select("payment_time", "client_id", "card_id", "merchant_id", "amount", "errors"),
        cardholders, cards, merchants)
    ok = ((F.col("client_found") == 1) & (F.col("card_found") == 1)
          & (F.col("merchant_found") == 1) & F.col("errors").isNull())
    return merchant_rollup(looked.withColumn("_ok", ok), "payment_time", grain, {
        "txn_cnt": F.count(F.lit(1)),
        "amount_sum": money_sum("amount"),
        "valid_cnt": F.count_if(F.col("_ok")),
        "rejected_cnt": F.count_if(~F.col("_ok")),
    })


def hourly_merchant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant and UTC hour: payments, amount, accepted and rejected counts."""
    src = Inputs(spark, data_dir)
    payments = src.payments_with("payment_time", "client_id", "card_id", "merchant_id",
                                 "amount", "errors")
    return merchant_rejects(payments, src.cardholders, src.cards, src.merchants, "1h")


def history_rollup(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Hourly and daily per-merchant totals of the payment history.

    The daily grain is summed from the hourly rows, so the payments are
    shuffled once.
    """
    rows = (payments.filter(F.col("payment_time").isNotNull())
            .select("id", "payment_time", "merchant_id", "amount", "errors")
            .join(labels.select("id", "is_fraud"), "id", "left"))
    hourly = merchant_rollup(rows, "payment_time", "1h", {
        "txn_cnt": F.count(F.lit(1)),
        "amount_sum": money_sum("amount"),
        "fraud_cnt": F.count_if(F.col("is_fraud") == 1),
        "error_cnt": F.count_if(F.col("errors").isNotNull()),
    })
    additive = ["txn_cnt", "amount_sum", "fraud_cnt", "error_cnt"]
    daily = reroll(hourly, "1d", additive)
    cols = ["grain", "window_start", "window_end", "merchant_id", *additive]
    return (hourly.withColumn("grain", F.lit("1h")).select(*cols)
            .unionByName(daily.withColumn("grain", F.lit("1d")).select(*cols))
            .withColumn("amount_sum", F.col("amount_sum").cast("decimal(18,2)")))


def historical_merchant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly and daily merchant totals and write them partitioned by window date."""
    src = Inputs(spark, data_dir)
    payments = src.payments_with("payment_time", "merchant_id", "amount", "errors")
    rollup = history_rollup(payments, src.labels)
    target = scoped_dir(spark, "tables", "merchant_rollup_history", source=data_dir)
    dated = rollup.withColumn("window_date", F.to_date("window_start"))
    write_table(dated.repartition("grain", "window_date"), target, partition_by=["grain", "window_date"])
    return (spark.read.parquet(target)
            .select("grain", "window_start", "window_end", "merchant_id", "txn_cnt",
                    "amount_sum", "fraud_cnt", "error_cnt"))


# Reference SQL (DuckDB) for the rollup jobs.
HOURLY_MERCHANT_REJECTS_SQL = ("WITH " + TYPED_PAYMENTS_SQL + "," + TYPED_CARDS_SQL + """,
flagged AS (
  SELECT p.payment_time, p.merchant_id, p.amount,
         (p.client_id IN (SELECT id FROM cardholders)
          AND p.card_id IN (SELECT id FROM typed_cards)
          AND p.merchant_id IN (SELECT id FROM merchants)
          AND p.errors IS NULL) AS ok
  FROM typed_payments p WHERE p.payment_time IS NOT NULL
)
SELECT date_trunc('hour', payment_time) AS window_start,
       date_trunc('hour', payment_time) + INTERVAL 1 HOUR AS window_end,
       merchant_id, count(*) AS txn_cnt,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_sum,
       count(*) FILTER (WHERE coalesce(ok, false)) AS valid_cnt,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected_cnt
FROM flagged GROUP BY 1, 2, 3""")

HISTORICAL_MERCHANT_ROLLUP_SQL = ("WITH " + TYPED_PAYMENTS_SQL + "," + TYPED_LABELS_SQL + """,
rows AS (
  SELECT p.payment_time, p.merchant_id, p.amount, p.errors, l.is_fraud
  FROM typed_payments p LEFT JOIN typed_labels l ON p.id = l.id
  WHERE p.payment_time IS NOT NULL
),
grains AS (SELECT * FROM (VALUES ('1h', 'hour'), ('1d', 'day')) g(grain, unit))
SELECT g.grain, date_trunc(g.unit, r.payment_time) AS window_start,
       date_trunc(g.unit, r.payment_time)
         + CASE g.grain WHEN '1h' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END AS window_end,
       r.merchant_id, count(*) AS txn_cnt, coalesce(sum(r.amount), 0)::DECIMAL(18, 2) AS amount_sum,
       count(*) FILTER (WHERE r.is_fraud = 1) AS fraud_cnt,
       count(*) FILTER (WHERE r.errors IS NOT NULL) AS error_cnt
FROM rows r CROSS JOIN grains g GROUP BY 1, 2, 3, 4""")
