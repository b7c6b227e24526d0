"""Decoding and encoding topic messages.

Messages carry JSON text in ``msg_value``. A value that is not a JSON object
is a reject; a value that is an object decodes field by field, so a missing
or mistyped field becomes NULL without losing the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import is_json_object, money_number, parse_time
from cardsentry.schemas import RAW_EVENT, SCORED_EVENT

ENVELOPE = ["topic_partition", "topic_offset"]


_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_KINDS = _INTEGER_KINDS + ["DOUBLE", "FLOAT"]


def _typed_field(parsed, name: str, dtype):
    """One payload field: NULL when missing, JSON null, or of the wrong JSON type."""
    path = f"$.{name}"
    kind = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
    kind_name = dtype.simpleString()
    if kind_name == "string":
        ok = kind == "STRING"
    elif kind_name in ("bigint", "int"):
        ok = kind.isin(*_INTEGER_KINDS)
    else:
        ok = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(ok, F.try_variant_get(parsed, path, kind_name))


def decode_messages(messages: DataFrame, schema, value: str = "msg_value",
                    keep: list[str] | None = None) -> DataFrame:
    """Rows of JSON-object messages with their payload fields as columns.

    Each value is parsed once into a variant; fields are read from it by type.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != value]
    parsed = messages.select(*keep, F.col(value).alias("_text"),
                             F.try_parse_json(F.col(value)).alias("_payload"))
    objects = parsed.filter(is_json_object(F.col("_text"), F.col("_payload")))
    fields = [_typed_field(F.col("_payload"), f.name, f.dataType).alias(f.name)
              for f in schema.fields]
    return objects.select(*[F.col(c) for c in keep], *fields)


def malformed_messages(messages: DataFrame, source_table: str,
                       value: str = "msg_value") -> DataFrame:
    """Messages whose value is not a JSON object, copied unchanged with their source."""
    return (messages.filter(~is_json_object(F.col(value)))
            .select(F.lit(source_table).alias("source_table"), "topic_partition",
                    "topic_offset", F.col(value).alias("msg_value"), "ingest_ts"))


def decode_payment_messages(messages: DataFrame) -> DataFrame:
    """Raw payment events with ``event_time`` read as UTC from ``order_time``."""
    decoded = decode_messages(messages, RAW_EVENT, keep=ENVELOPE)
    return decoded.select(
        *ENVELOPE, "order_time", parse_time("order_time").alias("event_time"), "id",
        "client_id", "card_id", "merchant_id", "amount", "use_chip", "error")


def decode_scored_messages(messages: DataFrame) -> DataFrame:
    """Scored events with the envelope and arrival time kept."""
    return decode_messages(messages, SCORED_EVENT, keep=ENVELOPE + ["ingest_ts"])


def to_raw_events(payments_file: DataFrame) -> DataFrame:
    """The eight-field raw event the payment terminal sends for each file row."""
    return payments_file.select(
        F.col("date").alias("order_time"), "id", "client_id", "card_id", "merchant_id",
        money_number("amount").alias("amount"), "use_chip",
        F.coalesce(F.col("errors"), F.lit("-")).alias("error"))


def encode_events(events: DataFrame, key: str | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """Rows as JSON messages; ``key`` names the column whose text keys each message.

    ``extra`` maps further columns of the result to the event columns that they copy.
    """
    fields = [c for c in events.columns]
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    msg_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
    copies = [F.col(c).alias(name) for name, c in (extra or {}).items()]
    return events.select(msg_key.alias("msg_key"), value.alias("msg_value"), *copies)
