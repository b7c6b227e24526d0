"""Loading jobs: typed dimension and fact tables, labels and their first checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import enrich, profile
from cardsentry.plans.inputs import (LABELLED_PAYMENTS_SQL_CTE, TYPED_ALL_CARDS_SQL,
                                     TYPED_CARDHOLDERS_SQL, TYPED_CARDS_SQL, TYPED_LABELS_SQL,
                                     TYPED_PAYMENTS_SQL, Inputs)
from cardsentry.schemas import CARDHOLDERS_FILE, MERCHANTS_FILE
from cardsentry.session import scoped_dir
from cardsentry.sources import loaders
from cardsentry.sources.messages import encode_events, to_raw_events
from cardsentry.sources.regions import type_state_shapes
from cardsentry.sources.sinks import load_if_empty, write_table
from cardsentry.sources.tables import source_exists

log = logging.getLogger(__name__)


def _table(spark: SparkSession, data_dir: str, name: str) -> str:
    return scoped_dir(spark, "tables", name, source=data_dir)


def _load_dimension(spark: SparkSession, data_dir: str, source: str, target: str,
                    build, schema) -> DataFrame:
    """Write a dimension when its table is absent or empty; return the stored table.

    A missing source is skipped with a notice and gives an empty table.
    """
    path = _table(spark, data_dir, target)
    if not source_exists(spark, data_dir, source):
        log.warning("source %s is missing in %s; %s not loaded", source, data_dir, target)
        empty = spark.createDataFrame([], schema)
        return build(empty)
    load_if_empty(build(Inputs(spark, data_dir).raw(source)), path)
    return spark.read.parquet(path)


def load_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cardholder dimension with money text parsed; loaded only into an empty table."""
    return _load_dimension(spark, data_dir, "cardholders", "cardholders",
                           loaders.type_cardholders, CARDHOLDERS_FILE)


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed card dimension of cards whose owner exists; unknown owners are quarantined."""
    src = Inputs(spark, data_dir)
    path = _table(spark, data_dir, "cards")
    if load_if_empty(src.cards, path):
        write_table(loaders.orphan_cards(src.all_cards, src.cardholders),
                    _table(spark, data_dir, "cards_rejected"))
    return spark.read.parquet(path)


def load_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed merchant dimension, copied unchanged; loaded only into an empty table."""
    return _load_dimension(spark, data_dir, "merchants", "merchants", loaders.type_merchants,
                           MERCHANTS_FILE)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments table, one row per payment id, written with a declared schema."""
    src = Inputs(spark, data_dir)
    path = _table(spark, data_dir, "payments")
    write_table(src.payments, path)
    return spark.read.parquet(path).select(*loaders.PAYMENT_COLUMNS)


def load_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 fraud flag per labelled payment id."""
    return Inputs(spark, data_dir).labels


def load_state_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region polygons per code; fails when the shape source is missing."""
    if not source_exists(spark, data_dir, "state_shapes"):
        raise FileNotFoundError(f"region shapes are missing from {data_dir}")
    path = _table(spark, data_dir, "regions")
    write_table(type_state_shapes(Inputs(spark, data_dir).raw("state_shapes")), path)
    return spark.read.parquet(path).select("stusps", "name", "statefp", "geometry_type", "polygons")


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with their 0/1 label; unlabelled payments drop out."""
    return Inputs(spark, data_dir).labelled


def training_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments with cardholder attributes and, when owned, card attributes."""
    src = Inputs(spark, data_dir)
    return enrich.training_enrichment(src.labelled, src.cardholders, src.all_cards).select(
        *enrich.TRAINING_COLUMNS)


def baseline_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-free labelled payments matching a cardholder and a card."""
    src = Inputs(spark, data_dir)
    payments = src.payments_with("amount", "merchant_state", "client_id", "card_id", "errors")
    return enrich.baseline_enrichment(payments, src.labels, src.cardholders, src.all_cards)


def raw_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-field raw event for every payment file row, repeats included."""
    return to_raw_events(Inputs(spark, data_dir).raw("payments"))


def publish_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment file as JSON messages keyed by client, written as a folder of JSON lines."""
    messages = encode_events(to_raw_events(Inputs(spark, data_dir).raw("payments")), key="client_id")
    path = scoped_dir(spark, "topics", "raw_payments", source=data_dir)
    messages.write.mode("overwrite").json(path)
    return spark.read.schema("msg_key string, msg_value string").json(path)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-NULL values per column of the typed payments table."""
    return profile.column_profile(Inputs(spark, data_dir).payments)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds, non-frauds, fraud rate and imbalance among labelled payments."""
    return profile.class_balance(Inputs(spark, data_dir).labelled)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights for imbalanced training in 'ratio' and 'balanced' modes."""
    return profile.class_weights(Inputs(spark, data_dir).labelled)


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references and repeated keys, also written to a reject table."""
    src = Inputs(spark, data_dir)
    out = enrich.integrity_violations(src.raw("payments"), src.raw("cards"), src.raw("cardholders"),
                                      src.raw("merchants"))
    path = _table(spark, data_dir, "integrity_violations")
    write_table(out, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the loading jobs.
LOAD_CARDHOLDERS_SQL = "WITH " + TYPED_CARDHOLDERS_SQL + " SELECT * FROM typed_cardholders"
LOAD_CARDS_SQL = "WITH " + TYPED_CARDS_SQL + " SELECT * FROM typed_cards"
LOAD_MERCHANTS_SQL = "SELECT id, merchant_city, merchant_state, zip, mcc, mcc_full FROM merchants"
LOAD_PAYMENTS_SQL = "WITH " + TYPED_PAYMENTS_SQL + " SELECT * FROM typed_payments"
LOAD_FRAUD_LABELS_SQL = "WITH " + TYPED_LABELS_SQL + " SELECT * FROM typed_labels"
LABELLED_PAYMENTS_SQL = "WITH " + LABELLED_PAYMENTS_SQL_CTE + " SELECT * FROM labelled"

TRAINING_ENRICHMENT_SQL = ("WITH " + LABELLED_PAYMENTS_SQL_CTE + "," + TYPED_CARDHOLDERS_SQL + ","
                           + TYPED_ALL_CARDS_SQL + """
SELECT l.id, l.client_id, l.card_id, l.is_fraud, h.current_age, h.gender, h.yearly_income,
       h.total_debt, h.credit_score, h.num_credit_cards, c.card_brand, c.card_type, c.has_chip,
       c.credit_limit, c.year_pin_last_changed
FROM labelled l
LEFT JOIN typed_cardholders h ON h.id = l.client_id
LEFT JOIN typed_all_cards c ON c.id = l.card_id AND c.client_id = l.client_id""")

BASELINE_ENRICHMENT_SQL = ("WITH " + TYPED_PAYMENTS_SQL + "," + TYPED_LABELS_SQL + ","
                           + TYPED_CARDHOLDERS_SQL + """
SELECT p.id, p.amount, p.merchant_state, h.current_age, h.gender, h.yearly_income, h.total_debt,
       c.card_brand, c.card_type, c.year_pin_last_changed, l.is_fraud
FROM typed_payments p
JOIN typed_cardholders h ON h.id = p.client_id
JOIN cards c ON c.id = p.card_id
JOIN typed_labels l ON l.id = p.id
WHERE p.errors IS NULL""")

RAW_PAYMENT_EVENTS_SQL = """
SELECT date AS order_time, id, client_id, card_id, merchant_id,
       TRY_CAST(regexp_replace(amount, '[^0-9.\\-]', '', 'g') AS DOUBLE) AS amount, use_chip,
       coalesce(errors, '-') AS error
FROM payments"""

COLUMN_PROFILE_SQL = "WITH " + TYPED_PAYMENTS_SQL + """,
n AS (SELECT count(*) AS row_count, count(id) AS c_id, count(payment_time) AS c_payment_time,
             count(client_id) AS c_client_id, count(card_id) AS c_card_id, count(amount) AS c_amount,
             count(use_chip) AS c_use_chip, count(merchant_id) AS c_merchant_id,
             count(merchant_city) AS c_merchant_city, count(merchant_state) AS c_merchant_state,
             count(zip) AS c_zip, count(mcc) AS c_mcc, count(errors) AS c_errors
      FROM typed_payments),
u AS (UNPIVOT n ON COLUMNS('^c_') INTO NAME col VALUE non_null_count)
SELECT substr(col, 3) AS column_name, row_count, non_null_count,
       CASE WHEN row_count = 0 THEN NULL ELSE 1 - non_null_count::DOUBLE / row_count END AS null_share
FROM u"""

CLASS_BALANCE_SQL = "WITH " + LABELLED_PAYMENTS_SQL_CTE + """,
c AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS positives,
             count(*) FILTER (WHERE is_fraud = 0) AS negatives FROM labelled)
SELECT positives, negatives,
       CASE WHEN positives + negatives = 0 THEN NULL
            ELSE positives::DOUBLE / (positives + negatives) END AS fraud_rate,
       CASE WHEN positives = 0 THEN NULL ELSE negatives::DOUBLE / positives END AS neg_per_pos
FROM c"""

CLASS_WEIGHTS_SQL = "WITH " + LABELLED_PAYMENTS_SQL_CTE + """,
c AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS p,
             count(*) FILTER (WHERE is_fraud = 0) AS q FROM labelled)
SELECT 'ratio' AS mode, CASE WHEN p = 0 THEN NULL ELSE q::DOUBLE / p END AS positive_weight,
       1.0::DOUBLE AS negative_weight FROM c
UNION ALL
SELECT 'balanced', CASE WHEN p = 0 THEN NULL ELSE (p + q)::DOUBLE / (2 * p) END,
       CASE WHEN q = 0 THEN NULL ELSE (p + q)::DOUBLE / (2 * q) END FROM c"""

INTEGRITY_VIOLATIONS_SQL = """
WITH pay AS (SELECT DISTINCT id, client_id, card_id, merchant_id FROM payments)
SELECT DISTINCT * FROM (
  SELECT 'duplicate_id' AS kind, 'payments' AS table_name, id AS row_id FROM payments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_id', 'cards', id FROM cards GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_id', 'cardholders', id FROM cardholders GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'duplicate_id', 'merchants', id FROM merchants GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'unknown_client', 'payments', p.id FROM pay p
    WHERE NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.id = p.client_id)
  UNION ALL SELECT 'unknown_card', 'payments', p.id FROM pay p
    WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.id = p.card_id)
  UNION ALL SELECT 'unknown_merchant', 'payments', p.id FROM pay p
    WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = p.merchant_id)
  UNION ALL SELECT 'card_not_owned', 'payments', p.id FROM pay p JOIN cards c ON c.id = p.card_id
    WHERE c.client_id IS DISTINCT FROM p.client_id
  UNION ALL SELECT 'orphan_card', 'cards', c.id FROM cards c
    WHERE NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.id = c.client_id)
)"""
