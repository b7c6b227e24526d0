"""Jobs over the raw payment topic: decode, look up, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import enrich
from cardsentry.plans.inputs import TYPED_CARDHOLDERS_SQL, TYPED_CARDS_SQL, Inputs
from cardsentry.sources.messages import ENVELOPE, malformed_messages

CLIENT_ATTRS = ["yearly_income", "current_age", "credit_score"]
CARD_ATTRS = ["credit_limit", "has_chip", "year_pin_last_changed", "card_brand"]
MERCHANT_ATTRS = ["mcc", "merchant_state", "zip"]


def enriched_events(src: Inputs, events: DataFrame | None = None) -> DataFrame:
    """Decoded payment events with lookup flags and the scoring attributes of each dimension."""
    events = src.payment_events if events is None else events
    return enrich.lookup_dimensions(events, src.cardholders, src.cards, src.merchants,
                                    CLIENT_ATTRS, CARD_ATTRS, MERCHANT_ATTRS)


def decode_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment events from the raw topic, decoded with the declared message schema."""
    return Inputs(spark, data_dir).payment_events


def enrich_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's cardholder, card and merchant attributes with a flag per miss."""
    out = enriched_events(Inputs(spark, data_dir))
    return out.select(*ENVELOPE, "id", "client_id", "card_id", "merchant_id", "client_found",
                      "card_found", "merchant_found", *CLIENT_ATTRS, *CARD_ATTRS, *MERCHANT_ATTRS)


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message marked valid or rejected, with the first failing check as the reason."""
    out = enriched_events(Inputs(spark, data_dir))
    is_valid, reason = enrich.validity("error")
    return out.select(*ENVELOPE, "id", is_valid.alias("is_valid"), reason.alias("reason"))


def malformed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of both topics that are not JSON objects (batch form of the reject stream)."""
    src = Inputs(spark, data_dir)
    return (malformed_messages(src.raw("payment_messages"), "payment_messages")
            .unionByName(malformed_messages(src.raw("scored_messages"), "scored_messages")))


# Reference SQL (DuckDB) for the topic jobs.
def json_field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(msg_value, {path}) = 'VARCHAR' THEN msg_value->>{path} END AS {name}"
    if kind == "long":
        return (f"CASE WHEN json_type(msg_value, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(msg_value->>{path} AS BIGINT) END AS {name}")
    if kind == "int":
        return (f"CASE WHEN json_type(msg_value, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(msg_value->>{path} AS INTEGER) END AS {name}")
    return (f"CASE WHEN json_type(msg_value, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(msg_value->>{path} AS DOUBLE) END AS {name}")


JSON_OBJECT_SQL = ("CASE WHEN coalesce(json_valid(msg_value), false) THEN json_type(msg_value) = 'OBJECT'"
                   " AND regexp_matches(msg_value, '^\\s*\\{[\\s\\S]*\\}\\s*$') ELSE false END")

RAW_FIELDS = [("order_time", "string"), ("id", "long"), ("client_id", "long"), ("card_id", "long"),
              ("merchant_id", "long"), ("amount", "double"), ("use_chip", "string"), ("error", "string")]

DECODED_EVENTS_SQL = """
objs AS MATERIALIZED (SELECT * FROM payment_messages WHERE """ + JSON_OBJECT_SQL + """),
decoded AS (
  SELECT topic_partition, topic_offset, """ + ", ".join(json_field_sql(n, k) for n, k in RAW_FIELDS) + """
  FROM objs
),
events AS (
  SELECT topic_partition, topic_offset, order_time,
         coalesce(try_strptime(order_time, '%Y-%m-%d %H:%M:%S.%g'),
                  try_strptime(order_time, '%Y-%m-%d %H:%M:%S')) AS event_time,
         id, client_id, card_id, merchant_id, amount, use_chip, error
  FROM decoded
)"""

DECODE_PAYMENT_MESSAGES_SQL = "WITH " + DECODED_EVENTS_SQL + " SELECT * FROM events"

ENRICHED_EVENTS_SQL = DECODED_EVENTS_SQL + "," + TYPED_CARDHOLDERS_SQL + "," + TYPED_CARDS_SQL + """,
enriched AS (
  SELECT e.*, (h.id IS NOT NULL)::INTEGER AS client_found, (c.id IS NOT NULL)::INTEGER AS card_found,
         (m.id IS NOT NULL)::INTEGER AS merchant_found, h.yearly_income, h.current_age,
         h.credit_score, c.credit_limit, c.has_chip, c.year_pin_last_changed, c.card_brand, m.mcc,
         m.merchant_state, m.zip
  FROM events e
  LEFT JOIN typed_cardholders h ON h.id = e.client_id
  LEFT JOIN typed_cards c ON c.id = e.card_id
  LEFT JOIN merchants m ON m.id = e.merchant_id
)"""

ENRICH_PAYMENT_EVENTS_SQL = "WITH " + ENRICHED_EVENTS_SQL + """
SELECT topic_partition, topic_offset, id, client_id, card_id, merchant_id, client_found, card_found,
       merchant_found, yearly_income, current_age, credit_score, credit_limit, has_chip,
       year_pin_last_changed, card_brand, mcc, merchant_state, zip
FROM enriched"""

VALIDATE_PAYMENTS_SQL = "WITH " + ENRICHED_EVENTS_SQL + """,
r AS (
  SELECT topic_partition, topic_offset, id,
         CASE WHEN client_found = 0 THEN 'unknown_client' WHEN card_found = 0 THEN 'unknown_card'
              WHEN merchant_found = 0 THEN 'unknown_merchant'
              WHEN error IS NULL OR error <> '-' THEN 'error' END AS reason
  FROM enriched
)
SELECT topic_partition, topic_offset, id, (reason IS NULL)::INTEGER AS is_valid, reason FROM r"""

MALFORMED_MESSAGES_SQL = """
SELECT 'payment_messages' AS source_table, topic_partition, topic_offset, msg_value, ingest_ts
FROM payment_messages WHERE NOT (""" + JSON_OBJECT_SQL + """)
UNION ALL
SELECT 'scored_messages', topic_partition, topic_offset, msg_value, ingest_ts
FROM scored_messages WHERE NOT (""" + JSON_OBJECT_SQL + ")"
