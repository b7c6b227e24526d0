"""Feature jobs: velocity, encoders and the training feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import encoders, enrich, features, velocity
from cardsentry.plans.inputs import (LABELLED_PAYMENTS_SQL_CTE, TYPED_ALL_CARDS_SQL,
                                     TYPED_CARDHOLDERS_SQL, TYPED_LABELS_SQL, TYPED_PAYMENTS_SQL,
                                     Inputs)
from cardsentry.plans.messages import MERCHANT_ATTRS
from cardsentry.session import cut_lineage


def _velocity_input(src: Inputs) -> DataFrame:
    return src.payments_with("client_id", "card_id", "payment_time", "amount")


def client_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: gap since the client's previous payment, 24-hour count, 1-hour amount."""
    return velocity.client_velocity(_velocity_input(Inputs(spark, data_dir)))


def client_velocity_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live scorer's variant: closed hour, signed amounts, day-old gaps read as none."""
    return velocity.client_velocity(_velocity_input(Inputs(spark, data_dir)), serving=True)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: gap since the card's previous use and its 24-hour count, ties sharing values."""
    return velocity.card_velocity(_velocity_input(Inputs(spark, data_dir)))


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed fraud rates per MCC, merchant state and zip, plus the global rate."""
    return encoders.fit_target_encoding(Inputs(spark, data_dir).labelled)


def _baseline_rows(src: Inputs) -> DataFrame:
    payments = src.payments_with("amount", "merchant_state", "client_id", "card_id", "errors")
    return enrich.baseline_enrichment(payments, src.labels, src.cardholders, src.all_cards)


def state_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of baseline training rows per merchant state."""
    return encoders.fit_frequency_encoding(_baseline_rows(Inputs(spark, data_dir)))


def _state_codes(src: Inputs) -> DataFrame:
    clean = src.payments_with("merchant_state", "errors").filter(F.col("errors").isNull())
    return encoders.fit_label_encoding(clean)


def state_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant states of error-free payments numbered in code-point order."""
    return _state_codes(Inputs(spark, data_dir))


def pin_reference_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest payment year among labelled payments, the base of PIN ages."""
    return Inputs(spark, data_dir).labelled.agg(
        F.max(F.year("payment_time")).cast("int").alias("reference_year"))


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-feature baseline training table."""
    src = Inputs(spark, data_dir)
    rows = _baseline_rows(src)
    return features.baseline_features(rows, _state_codes(src), encoders.fit_frequency_encoding(rows))


def training_rows(src: Inputs) -> DataFrame:
    """Labelled payments with cardholder and (owned) card attributes, one row per payment."""
    return enrich.training_enrichment(src.labelled, src.cardholders, src.all_cards)


class FittedContext:
    """Encoders and the reference year fitted on all labelled payments, of which only the columns that tell them are read."""

    def __init__(self, src: Inputs, unknown_as_category: bool = False):
        rows = cut_lineage(src.labelled_with("payment_time", *encoders.RISK_FEATURES).drop("id"))
        self.encodings = cut_lineage(encoders.fit_target_encoding(rows, unknown_as_category=unknown_as_category))
        self.prior = encoders.global_rate(self.encodings)
        self.reference_year = encoders.reference_year(rows)


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen-feature context table with category risks."""
    src = Inputs(spark, data_dir)
    fit = FittedContext(src)
    return features.context_features(training_rows(src), fit.encodings, fit.prior, fit.reference_year)


def velocity_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context features plus the client's gap, 24-hour count and 1-hour amount."""
    src = Inputs(spark, data_dir)
    fit = FittedContext(src)
    vel = velocity.client_velocity(_velocity_input(src))
    return features.velocity_features(training_rows(src), vel, fit.encodings, fit.prior,
                                      fit.reference_year)


def deployed_rows(src: Inputs) -> DataFrame:
    """Training rows with client velocity attached, ready for the deployed feature builder.

    Category, state and zip come from the merchant table, where the scorer looks them up too.
    """
    vel = velocity.client_velocity(_velocity_input(src))
    merchants = src.merchants.select(F.col("id").alias("merchant_id"), *MERCHANT_ATTRS)
    return (training_rows(src).drop(*MERCHANT_ATTRS).join(merchants, "merchant_id", "left")
            .join(vel.drop("client_id"), "id", "left"))


def deployed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen deployed features in fixed order, category text as the scorer reads it."""
    src = Inputs(spark, data_dir)
    year = encoders.reference_year(src.labelled_with("payment_time"))
    return features.deployed_features(deployed_rows(src), year)


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen compact features with per-card velocity and 'Unknown' categories."""
    src = Inputs(spark, data_dir)
    fit = FittedContext(src, unknown_as_category=True)
    card = velocity.card_velocity(src.payments_with("card_id", "payment_time", "amount"))
    return features.compact_features(training_rows(src), card, fit.encodings, fit.prior,
                                     fit.reference_year)


# Reference SQL (DuckDB): velocity as a brute-force self join per client or card.
VELOCITY_INPUT_SQL = TYPED_PAYMENTS_SQL + """,
p AS (SELECT id, client_id, card_id, payment_time AS t, epoch_us(payment_time) AS us, amount
      FROM typed_payments WHERE payment_time IS NOT NULL)"""

CLIENT_VELOCITY_SQL = "WITH " + VELOCITY_INPUT_SQL + """,
prev AS (SELECT id, client_id, us, lag(us) OVER (PARTITION BY client_id ORDER BY us, id) AS pus FROM p),
agg AS (
  SELECT a.id,
         count(b.amount) AS c24,
         coalesce(sum(abs(b.amount)) FILTER (WHERE b.us > a.us - 3600000000), 0) AS s1
  FROM p a JOIN p b ON a.client_id = b.client_id AND b.us <= a.us AND b.us > a.us - 86400000000
                   AND (b.us < a.us OR b.id <= a.id)
  GROUP BY a.id
)
SELECT prev.id, prev.client_id,
       CASE WHEN pus IS NULL THEN 999999 ELSE (prev.us - pus) // 1000000 END::BIGINT AS time_diff_seconds,
       agg.c24::BIGINT AS count_24h, agg.s1::DECIMAL(18, 2) AS sum_amt_1h
FROM prev JOIN agg ON agg.id = prev.id"""

CLIENT_VELOCITY_SERVING_SQL = "WITH " + VELOCITY_INPUT_SQL + """,
prev AS (SELECT id, client_id, us, lag(us) OVER (PARTITION BY client_id ORDER BY us, id) AS pus FROM p),
agg AS (
  SELECT a.id,
         count(b.amount) FILTER (WHERE b.us > a.us - 86400000000) AS c24,
         coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 3600000000), 0) AS s1
  FROM p a JOIN p b ON a.client_id = b.client_id AND b.us <= a.us AND b.us > a.us - 86400000000
                   AND (b.us < a.us OR b.id <= a.id)
  GROUP BY a.id
)
SELECT prev.id, prev.client_id,
       CASE WHEN pus IS NULL OR prev.us - pus >= 86400000000 THEN 999999
            ELSE (prev.us - pus) // 1000000 END::BIGINT AS time_diff_seconds,
       agg.c24::BIGINT AS count_24h, agg.s1::DECIMAL(18, 2) AS sum_amt_1h
FROM prev JOIN agg ON agg.id = prev.id"""

CARD_VELOCITY_SQL = "WITH " + VELOCITY_INPUT_SQL + """,
groups AS (SELECT DISTINCT card_id, us FROM p),
gprev AS (SELECT card_id, us, lag(us) OVER (PARTITION BY card_id ORDER BY us) AS pus FROM groups),
cnt AS (
  SELECT a.id, count(b.amount) AS c
  FROM p a LEFT JOIN p b ON a.card_id = b.card_id AND b.us < a.us AND b.us > a.us - 86400000000
  GROUP BY a.id
)
SELECT p.id, p.card_id,
       CASE WHEN g.pus IS NULL THEN 999999 ELSE (p.us - g.pus) // 1000000 END::BIGINT AS card_time_diff_seconds,
       (cnt.c + 1)::BIGINT AS card_count_24h
FROM p JOIN gprev g ON g.card_id = p.card_id AND g.us = p.us JOIN cnt ON cnt.id = p.id"""

TARGET_ENCODINGS_CTE_SQL = """
te_pairs AS (
  SELECT 'mcc' AS feature, CAST(CAST(mcc AS BIGINT) AS VARCHAR) AS category, is_fraud FROM labelled
  WHERE mcc IS NOT NULL
  UNION ALL SELECT 'merchant_state', coalesce(merchant_state, 'Online'), is_fraud FROM labelled
  UNION ALL SELECT 'zip', CAST(CAST(zip AS BIGINT) AS VARCHAR), is_fraud FROM labelled WHERE zip IS NOT NULL
),
te AS (
  SELECT feature, category, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
         (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
  FROM te_pairs GROUP BY feature, category
  UNION ALL
  SELECT 'global', NULL, count(*), count(*) FILTER (WHERE is_fraud = 1),
         CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) END
  FROM labelled
)"""

TARGET_ENCODINGS_SQL = "WITH " + LABELLED_PAYMENTS_SQL_CTE + "," + TARGET_ENCODINGS_CTE_SQL + """
SELECT feature, category, rows, frauds, fraud_rate FROM te"""

BASELINE_ROWS_SQL = TYPED_PAYMENTS_SQL + "," + TYPED_LABELS_SQL + "," + TYPED_CARDHOLDERS_SQL + """,
base AS (
  SELECT p.id, p.amount, p.merchant_state, h.current_age, h.gender, h.yearly_income, h.total_debt,
         c.card_brand, c.card_type, c.year_pin_last_changed, l.is_fraud
  FROM typed_payments p
  JOIN typed_cardholders h ON h.id = p.client_id
  JOIN cards c ON c.id = p.card_id
  JOIN typed_labels l ON l.id = p.id
  WHERE p.errors IS NULL
),
freq AS (
  SELECT coalesce(merchant_state, 'Online') AS merchant_state, count(*) AS rows,
         count(*)::DOUBLE / sum(count(*)) OVER () AS share
  FROM base GROUP BY 1
),
codes AS (
  SELECT merchant_state, (row_number() OVER (ORDER BY merchant_state) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT coalesce(merchant_state, 'Online') AS merchant_state
        FROM typed_payments WHERE errors IS NULL)
)"""

STATE_FREQUENCY_ENCODING_SQL = "WITH " + BASELINE_ROWS_SQL + " SELECT merchant_state, rows, share FROM freq"

STATE_LABEL_ENCODING_SQL = "WITH " + BASELINE_ROWS_SQL + " SELECT merchant_state, code FROM codes"

PIN_REFERENCE_YEAR_SQL = ("WITH " + LABELLED_PAYMENTS_SQL_CTE
                          + " SELECT max(year(payment_time))::INTEGER AS reference_year FROM labelled")

BASELINE_FEATURES_SQL = "WITH " + BASELINE_ROWS_SQL + """
SELECT b.id, abs(b.amount)::DECIMAL(12, 2) AS amount, c.code AS state_code, b.current_age,
       CASE WHEN b.gender = 'Male' THEN 1 WHEN b.gender = 'Female' THEN 0 END AS is_male,
       CASE WHEN b.yearly_income IS NULL OR b.yearly_income = 0 THEN NULL
            ELSE round_even(b.total_debt::DOUBLE / b.yearly_income * 100, 2) END AS debt_income_pct,
       (list_position(['Visa', 'Mastercard', 'Discover', 'Amex'], b.card_brand) - 1)::INTEGER AS card_brand_code,
       (list_position(['Credit', 'Debit', 'Debit (Prepaid)'], b.card_type) - 1)::INTEGER AS card_type_code,
       ((SELECT max(year_pin_last_changed) FROM base) - b.year_pin_last_changed)::INTEGER AS pin_years_gap,
       f.share AS state_freq, b.is_fraud
FROM base b
LEFT JOIN codes c ON c.merchant_state = coalesce(b.merchant_state, 'Online')
LEFT JOIN freq f ON f.merchant_state = coalesce(b.merchant_state, 'Online')"""

CONTEXT_FEATURES_SQL = ("WITH " + LABELLED_PAYMENTS_SQL_CTE + "," + TYPED_CARDHOLDERS_SQL + ","
                        + TYPED_ALL_CARDS_SQL + "," + TARGET_ENCODINGS_CTE_SQL + """,
ref AS (SELECT max(year(payment_time)) AS y FROM labelled),
g AS (SELECT fraud_rate FROM te WHERE feature = 'global'),
base AS (
  SELECT l.*, h.current_age, h.yearly_income, h.credit_score, h.num_credit_cards, c.has_chip,
         c.credit_limit, c.year_pin_last_changed, abs(l.amount)::DOUBLE AS amt
  FROM labelled l
  LEFT JOIN typed_cardholders h ON h.id = l.client_id
  LEFT JOIN typed_all_cards c ON c.id = l.card_id AND c.client_id = l.client_id
),
raw AS (
  SELECT b.id, b.amt AS amount,
         b.amt / CASE WHEN b.credit_limit IS NULL OR b.credit_limit = 0 THEN 1.0
                      ELSE b.credit_limit::DOUBLE END AS utilization_ratio,
         b.amt / (b.yearly_income::DOUBLE + 1) AS amount_income_ratio,
         CASE WHEN b.has_chip = 'YES' AND b.use_chip = 'Swipe Transaction' THEN 1 ELSE 0 END AS tech_mismatch,
         (SELECT y FROM ref) - b.year_pin_last_changed AS pin_years_gap,
         b.num_credit_cards, hour(b.payment_time) AS hour,
         CASE WHEN hour(b.payment_time) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
         coalesce(tm.fraud_rate, (SELECT fraud_rate FROM g)) AS mcc_risk,
         coalesce(ts.fraud_rate, (SELECT fraud_rate FROM g)) AS state_risk,
         coalesce(tz.fraud_rate, (SELECT fraud_rate FROM g)) AS zip_risk,
         b.current_age, b.credit_score, b.is_fraud
  FROM base b
  LEFT JOIN te tm ON tm.feature = 'mcc' AND tm.category = CAST(CAST(b.mcc AS BIGINT) AS VARCHAR)
  LEFT JOIN te ts ON ts.feature = 'merchant_state' AND ts.category = coalesce(b.merchant_state, 'Online')
  LEFT JOIN te tz ON tz.feature = 'zip' AND tz.category = CAST(CAST(b.zip AS BIGINT) AS VARCHAR)
)
SELECT id,
       CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN 0 ELSE amount END AS amount,
       CASE WHEN utilization_ratio IS NULL OR isnan(utilization_ratio) OR isinf(utilization_ratio) THEN 0
            ELSE utilization_ratio END AS utilization_ratio,
       CASE WHEN amount_income_ratio IS NULL OR isnan(amount_income_ratio) OR isinf(amount_income_ratio)
            THEN 0 ELSE amount_income_ratio END AS amount_income_ratio,
       tech_mismatch::INTEGER AS tech_mismatch, coalesce(pin_years_gap, 0)::INTEGER AS pin_years_gap,
       coalesce(num_credit_cards, 0)::INTEGER AS num_credit_cards, coalesce(hour, 0)::INTEGER AS hour,
       is_night::INTEGER AS is_night, coalesce(mcc_risk, 0) AS mcc_risk,
       coalesce(state_risk, 0) AS state_risk, coalesce(zip_risk, 0) AS zip_risk,
       coalesce(current_age, 0)::INTEGER AS current_age,
       coalesce(credit_score, 0)::INTEGER AS credit_score, is_fraud
FROM raw""")
