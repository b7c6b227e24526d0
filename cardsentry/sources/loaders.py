"""Typed dimension and fact tables built from the raw exports.

Each function is a DataFrame -> DataFrame transform; the jobs in
``cardsentry.plans`` wire them to sources and sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import money_decimal, money_whole, parse_time


def type_cardholders(raw: DataFrame) -> DataFrame:
    """Cardholders with money text parsed to whole numbers; nothing else changes."""
    return raw.select(
        F.col("id").cast("long"), "current_age", "retirement_age", "birth_year", "birth_month",
        "gender", "address", "latitude", "longitude",
        money_whole("per_capita_income").alias("per_capita_income"),
        money_whole("yearly_income").alias("yearly_income"),
        money_whole("total_debt").alias("total_debt"),
        "credit_score", "num_credit_cards")


def type_cards(raw: DataFrame) -> DataFrame:
    """All cards with the credit limit parsed to decimal(12,2), owners unchecked."""
    return raw.select(
        "id", "client_id", "card_brand", "card_type", "card_number", "expires", "cvv",
        "has_chip", "num_cards_issued", money_decimal("credit_limit").alias("credit_limit"),
        "acct_open_date", "year_pin_last_changed", "card_on_dark_web")


def owned_cards(cards: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Cards whose owner exists (a semi join: each card stays at most once)."""
    return cards.join(cardholders.select(F.col("id").alias("client_id")), "client_id",
                      "left_semi").select(*cards.columns)


def orphan_cards(cards: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Cards naming an owner that is not a cardholder (the quarantine output)."""
    return cards.join(cardholders.select(F.col("id").alias("client_id")), "client_id",
                      "left_anti").select(*cards.columns)


def type_merchants(raw: DataFrame) -> DataFrame:
    return raw.select("id", "merchant_city", "merchant_state", "zip", "mcc", "mcc_full")


PAYMENT_COLUMNS = ["id", "payment_time", "client_id", "card_id", "amount", "use_chip",
                   "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors"]


def type_payments(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per payment id with a UTC time, signed decimal amount and integer zip.

    Rows sharing an id are exact repeats of one export line, so removing
    duplicate rows over any column set that includes ``id`` leaves one row per
    payment. Restricting ``columns`` to what a job needs keeps the de-duplicating
    shuffle narrow. Rows are dealt by ``id`` for it, so a join by ``id`` that
    follows needs no second shuffle. Dates in another format give a NULL time
    and the row is kept.
    """
    typed = {
        "id": F.col("id"),
        "payment_time": parse_time("date"),
        "client_id": F.col("client_id"),
        "card_id": F.col("card_id"),
        "amount": money_decimal("amount"),
        "use_chip": F.col("use_chip"),
        "merchant_id": F.col("merchant_id"),
        "merchant_city": F.col("merchant_city"),
        "merchant_state": F.col("merchant_state"),
        "zip": F.col("zip").try_cast("int"),
        "mcc": F.col("mcc"),
        "errors": F.col("errors"),
    }
    wanted = list(columns) if columns else PAYMENT_COLUMNS
    if "id" not in wanted:
        wanted = ["id", *wanted]
    return raw.select(*[typed[c].alias(c) for c in wanted]).repartition("id").dropDuplicates()


def type_fraud_labels(raw: DataFrame) -> DataFrame:
    """One 0/1 fraud flag per labelled payment id ('Yes' exactly is fraud)."""
    return raw.select("id", (F.col("target") == "Yes").cast("int").alias("is_fraud"))
