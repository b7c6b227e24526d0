"""Joins between payments, labels and the three dimensions.

No join here carries a broadcast hint: dimension tables grow with the data,
so the strategy is left to adaptive execution, which broadcasts a side only
after measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_COLUMNS = ["id", "payment_time", "client_id", "card_id", "merchant_id", "amount",
                    "use_chip", "mcc", "merchant_state", "zip", "errors", "is_fraud"]


def labelled_payments(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Typed payments with their 0/1 label; unlabelled payments drop out."""
    joined = payments.join(labels.select("id", "is_fraud"), "id", "inner")
    return joined.select(*[c for c in LABELLED_COLUMNS if c in joined.columns])


def training_enrichment(labelled: DataFrame, cardholders: DataFrame, cards: DataFrame) -> DataFrame:
    """Labelled payments with their cardholder and, only if owned by that cardholder, their card."""
    holders = cardholders.select(
        F.col("id").alias("client_id"), "current_age", "gender", "yearly_income", "total_debt",
        "credit_score", "num_credit_cards")
    card_cols = cards.select(
        F.col("id").alias("card_id"), "client_id", "card_brand", "card_type", "has_chip",
        "credit_limit", "year_pin_last_changed")
    return (labelled.join(holders, "client_id", "left")
            .join(card_cols, ["card_id", "client_id"], "left"))


TRAINING_COLUMNS = ["id", "client_id", "card_id", "is_fraud", "current_age", "gender",
                    "yearly_income", "total_debt", "credit_score", "num_credit_cards",
                    "card_brand", "card_type", "has_chip", "credit_limit", "year_pin_last_changed"]


def baseline_enrichment(payments: DataFrame, labels: DataFrame, cardholders: DataFrame,
                        cards: DataFrame) -> DataFrame:
    """Error-free labelled payments matching a cardholder and a card (card by id alone)."""
    holders = cardholders.select(F.col("id").alias("client_id"), "current_age", "gender",
                                 "yearly_income", "total_debt")
    card_cols = cards.select(F.col("id").alias("card_id"), "card_brand", "card_type",
                             "year_pin_last_changed")
    return (payments.filter(F.col("errors").isNull())
            .join(holders, "client_id", "inner")
            .join(card_cols, "card_id", "inner")
            .join(labels.select("id", "is_fraud"), "id", "inner")
            .select("id", "amount", "merchant_state", "current_age", "gender", "yearly_income",
                    "total_debt", "card_brand", "card_type", "year_pin_last_changed", "is_fraud"))


def lookup_dimensions(events: DataFrame, cardholders: DataFrame, cards: DataFrame,
                      merchants: DataFrame, client_attrs=(), card_attrs=(),
                      merchant_attrs=()) -> DataFrame:
    """Look up each event's cardholder, card and merchant, recording every miss.

    Adds ``client_found``, ``card_found`` and ``merchant_found`` (1 or 0; a NULL id
    is a miss) plus the requested attribute columns, NULL on a miss. Card
    ownership is not checked.
    """
    def side(dim, key, flag, attrs):
        return dim.select(F.col("id").alias(key), F.lit(1).alias(flag), *attrs)

    out = (events
           .join(side(cardholders, "client_id", "client_found", client_attrs), "client_id", "left")
           .join(side(cards, "card_id", "card_found", card_attrs), "card_id", "left")
           .join(side(merchants, "merchant_id", "merchant_found", merchant_attrs),
                 "merchant_id", "left"))
    return out.withColumns({f: F.coalesce(F.col(f), F.lit(0)).cast("int")
                            for f in ("client_found", "card_found", "merchant_found")})


def validity(error_col: str = "error"):
    """(is_valid, reason) expressions over the lookup flags and the error field.

    Valid means all three references resolve and the error field is exactly
    '-'. The reason names the first failing check.
    """
    err_ok = F.coalesce(F.col(error_col) == "-", F.lit(False))
    reason = (F.when(F.col("client_found") == 0, "unknown_client")
              .when(F.col("card_found") == 0, "unknown_card")
              .when(F.col("merchant_found") == 0, "unknown_merchant")
              .when(~err_ok, "error"))
    return reason.isNull().cast("int"), reason


def integrity_violations(payments: DataFrame, cards: DataFrame, cardholders: DataFrame,
                         merchants: DataFrame) -> DataFrame:
    """Every broken reference and repeated key, one row per (kind, table_name, row_id)."""
    def duplicates(df, table):
        return (df.groupBy("id").count().filter("count > 1")
                .select(F.lit("duplicate_id").alias("kind"), F.lit(table).alias("table_name"),
                        F.col("id").alias("row_id")))

    pay = payments.select("id", "client_id", "card_id", "merchant_id").distinct()
    holder_ids = cardholders.select(F.col("id").alias("client_id")).distinct()
    card_owner = cards.select(F.col("id").alias("card_id"),
                              F.col("client_id").alias("owner_id")).distinct()
    merchant_ids = merchants.select(F.col("id").alias("merchant_id")).distinct()

    def kind(df, name, table):
        return df.select(F.lit(name).alias("kind"), F.lit(table).alias("table_name"),
                         F.col("id").alias("row_id"))

    unknown_client = kind(pay.join(holder_ids, "client_id", "left_anti"), "unknown_client",
                          "payments")
    unknown_card = kind(pay.join(card_owner, "card_id", "left_anti"), "unknown_card", "payments")
    unknown_merchant = kind(pay.join(merchant_ids, "merchant_id", "left_anti"),
                            "unknown_merchant", "payments")
    not_owned = kind(pay.join(card_owner, "card_id", "inner")
                     .filter(~F.col("owner_id").eqNullSafe(F.col("client_id"))),
                     "card_not_owned", "payments")
    orphan = kind(cards.select("id", "client_id").join(holder_ids, "client_id", "left_anti"),
                  "orphan_card", "cards")
    parts = [duplicates(payments, "payments"), duplicates(cards, "cards"),
             duplicates(cardholders, "cardholders"), duplicates(merchants, "merchants"),
             unknown_client, unknown_card, unknown_merchant, not_owned, orphan]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
