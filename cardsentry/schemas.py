"""Declared schemas for every source, message and output table.

Schemas are declared once here and never inferred from the data.
"""

from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TIMESTAMP = T.TimestampType()
MONEY = T.DecimalType(12, 2)
ROLLUP_MONEY = T.DecimalType(18, 2)
LEDGER_MONEY = T.DecimalType(10, 2)


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Files as exported: money columns are text such as "$1,234.50".
CARDHOLDERS_FILE = struct(
    ("id", LONG), ("current_age", INT), ("retirement_age", INT), ("birth_year", INT),
    ("birth_month", INT), ("gender", STRING), ("address", STRING), ("latitude", DOUBLE),
    ("longitude", DOUBLE), ("per_capita_income", STRING), ("yearly_income", STRING),
    ("total_debt", STRING), ("credit_score", INT), ("num_credit_cards", INT))

CARDS_FILE = struct(
    ("id", LONG), ("client_id", LONG), ("card_brand", STRING), ("card_type", STRING),
    ("card_number", STRING), ("expires", STRING), ("cvv", INT), ("has_chip", STRING),
    ("num_cards_issued", INT), ("credit_limit", STRING), ("acct_open_date", STRING),
    ("year_pin_last_changed", INT), ("card_on_dark_web", STRING))

MERCHANTS_FILE = struct(
    ("id", LONG), ("merchant_city", STRING), ("merchant_state", STRING), ("zip", INT),
    ("mcc", INT), ("mcc_full", STRING))

PAYMENTS_FILE = struct(
    ("id", LONG), ("date", STRING), ("client_id", LONG), ("card_id", LONG), ("amount", STRING),
    ("use_chip", STRING), ("merchant_id", LONG), ("merchant_city", STRING),
    ("merchant_state", STRING), ("zip", DOUBLE), ("mcc", INT), ("errors", STRING))

FRAUD_LABELS_FILE = struct(("id", LONG), ("target", STRING))

HOLDOUT_SCORES_FILE = struct(("payment_id", LONG), ("model_name", STRING), ("score", DOUBLE))

TOPIC_FILE = struct(
    ("topic_partition", INT), ("topic_offset", LONG), ("msg_key", STRING),
    ("msg_value", STRING), ("ingest_ts", TIMESTAMP))

STATE_SHAPES_FILE = T.StructType([
    T.StructField("feature_no", INT),
    T.StructField("properties", struct(("STUSPS", STRING), ("NAME", STRING), ("STATEFP", STRING))),
    T.StructField("geometry", struct(("type", STRING), ("coordinates", STRING))),
])

SOURCE_SCHEMAS = {
    "cardholders": CARDHOLDERS_FILE,
    "cards": CARDS_FILE,
    "merchants": MERCHANTS_FILE,
    "payments": PAYMENTS_FILE,
    "fraud_labels": FRAUD_LABELS_FILE,
    "holdout_scores": HOLDOUT_SCORES_FILE,
    "payment_messages": TOPIC_FILE,
    "scored_messages": TOPIC_FILE,
    "state_shapes": STATE_SHAPES_FILE,
}

# Message payloads. Flags travel as 0/1 numbers and are read as integers.
RAW_EVENT = struct(
    ("order_time", STRING), ("id", LONG), ("client_id", LONG), ("card_id", LONG),
    ("merchant_id", LONG), ("amount", DOUBLE), ("use_chip", STRING), ("error", STRING))

SCORED_EVENT = struct(
    ("id", LONG), ("order_id", LONG), ("order_time", STRING), ("client_id", LONG),
    ("card_id", LONG), ("merchant_id", LONG), ("amount", DOUBLE), ("use_chip", STRING),
    ("error", STRING), ("is_valid", INT), ("is_fraud", INT), ("is_severe_fraud", INT),
    ("scored_at", STRING))

# Region geometry: polygons -> rings -> points -> [x, y].
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(DOUBLE))))
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(DOUBLE)))
