"""Reports for fraud analysts and model owners: data theft at merchants, copied and shared cards, late arrivals and drifting inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators import encoders, features, velocity
from cardsentry.operators.drift import distribution_drift
from cardsentry.operators.geo import neighbouring_regions
from cardsentry.operators.graph import connected_groups
from cardsentry.operators.lateness import velocity_changes
from cardsentry.operators.travel import quick_moves
from cardsentry.plans.inputs import TYPED_LABELS_SQL, TYPED_PAYMENTS_SQL, Inputs
from cardsentry.plans.training import scorer_rows
from cardsentry.session import cut_lineage
from cardsentry.sources.messages import ENVELOPE, decode_messages
from cardsentry.functions import parse_time
from cardsentry.schemas import RAW_EVENT


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers' cards are later defrauded elsewhere, a sign that card data was stolen there.

    Per merchant: cards that used it, how many of them had a fraud at another merchant after their first use, that share,
    and by how many cards it exceeds the overall share. Each card is summed up by its latest fraud at its two latest fraud
    merchants: one of the two is always another merchant, so uses never meet all frauds of a card.
    """
    src = Inputs(spark, data_dir)
    frauds = src.labels.where("is_fraud = 1").select("id", "is_fraud")
    payments = src.payments_with("payment_time", "card_id", "merchant_id").where(F.col("payment_time").isNotNull()).join(frauds, "id", "left")
    uses = payments.where("is_fraud is null").groupBy("merchant_id", "card_id").agg(F.min("payment_time").alias("first_use"))
    latest = payments.where("is_fraud = 1").groupBy("card_id", "merchant_id").agg(F.max("payment_time").alias("at"))
    ranked = latest.withColumn("_n", F.row_number().over(Window.partitionBy("card_id").orderBy(F.desc("at"), "merchant_id"))).where("_n <= 2")
    cards = ranked.groupBy("card_id").agg(*[F.max(F.when(F.col("_n") == n, F.col(c))).alias(name) for n, c, name in (
        (1, "merchant_id", "_merchant"), (1, "at", "_latest"), (2, "at", "_elsewhere"))])
    elsewhere = F.when(F.col("merchant_id") == F.col("_merchant"), F.col("_elsewhere")).otherwise(F.col("_latest"))
    found = cut_lineage(uses.join(cards, "card_id", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(elsewhere > F.col("first_use")).alias("later_defrauded")))
    overall = found.agg((F.sum("later_defrauded") / F.sum("cards")).alias("_overall"))
    return found.crossJoin(F.broadcast(overall)).select(  # one row
        "merchant_id", "cards", "later_defrauded", (F.col("later_defrauded") / F.col("cards")).alias("share"),
        (F.col("later_defrauded") - F.col("cards") * F.col("_overall")).alias("excess"))


def card_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients tied together by paying with each other's cards, a sign of organised fraud.

    Per client with a tie: its ring, named for the ring's lowest client, and how many clients, shared uses, cards and frauds
    the ring has. All uses of a card belong to its owner's ring, so uses are added up by card before rings are.
    """
    src = Inputs(spark, data_dir)
    owners = src.all_cards.select(F.col("id").alias("card_id"), F.col("client_id").alias("owner")).distinct()
    frauds = src.labels.where("is_fraud = 1").select("id", "is_fraud").distinct()
    shared = src.payments_with("client_id", "card_id").join(owners, "card_id").where("client_id <> owner").join(frauds, "id", "left")
    uses = cut_lineage(shared.groupBy("client_id", "owner", "card_id").agg(F.count(F.lit(1)).alias("uses"), F.count("is_fraud").alias("frauds")))
    rings = cut_lineage(connected_groups(uses.select(F.col("client_id").alias("a"), F.col("owner").alias("b"))))
    cards = uses.groupBy("card_id").agg(F.min("owner").alias("node"), F.sum("uses").alias("uses"), F.sum("frauds").alias("frauds"))
    totals = cards.join(rings, "node").groupBy("group_id").agg(
        F.sum("uses").alias("ring_uses"), F.count(F.lit(1)).alias("ring_cards"), F.sum("frauds").alias("ring_frauds"))
    sizes = rings.groupBy("group_id").agg(F.count(F.lit(1)).alias("ring_clients"))
    return rings.join(sizes.join(totals, "group_id"), "group_id").select(
        F.col("node").alias("client_id"), F.col("group_id").alias("ring_id"), "ring_clients", "ring_uses", "ring_cards", "ring_frauds")


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used in person in two distant regions within an hour, a sign that the card was copied.

    One row per payment that follows the card's previous one in person by less than an hour, from a region that is neither the
    same nor a neighbour. Online payments and places outside the known regions are passed over.
    """
    src = Inputs(spark, data_dir)
    regions = cut_lineage(src.regions.select("stusps", "polygons"))
    in_person = src.payments_with("payment_time", "card_id", "use_chip", "merchant_state").where(
        F.col("payment_time").isNotNull() & F.col("use_chip").isin("Swipe Transaction", "Chip Transaction"))
    placed = in_person.withColumnRenamed("merchant_state", "region").join(regions.select(F.col("stusps").alias("region")), "region", "left_semi")
    near = neighbouring_regions(regions).withColumnRenamed("neighbour", "previous_region")
    return quick_moves(placed).join(near, ["region", "previous_region"], "left_anti").select(
        "id", "card_id", "payment_time", "region", "previous_id", "previous_region", "seconds")


def live_payments(src: Inputs) -> DataFrame:
    """Valid payments of the raw topic with a time and an id, the first delivery of each, with what the scorer looks up."""
    decoded = decode_messages(src.raw("payment_messages"), RAW_EVENT, keep=[*ENVELOPE, "ingest_ts"]).withColumn("event_time", parse_time("order_time"))
    usable = scorer_rows(decoded, src, "event_time", F.coalesce(F.col("error") == "-", F.lit(False))).where(
        "is_valid = 1 and id is not null and event_time is not null")
    columns = [c for c in usable.columns if c != "id"]
    first = usable.groupBy("id").agg(F.min_by(F.struct(*columns), F.struct("ingest_ts", *ENVELOPE)).alias("_v"))
    return first.select("id", *[F.col(f"_v.{c}").alias(c) for c in columns])


def velocity_stream_vs_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, how many live velocity values differ from the batch definition because of late arrivals.

    A live value covers what had been delivered up to its payment. ``gap_changed``, ``count_changed``, ``sum_changed`` and
    ``any_changed`` count payments that are not late; ``late_changed`` counts late ones with any difference.
    """
    rows = live_payments(Inputs(spark, data_dir)).select("id", "client_id", "event_time", "amount", "ingest_ts", *ENVELOPE)
    # After a sort over all partitions the row numbers rise with every delivery.
    delivered = cut_lineage(rows.orderBy("ingest_ts", *ENVELOPE).withColumn("delivery", F.monotonically_increasing_id()))
    flags = velocity_changes(delivered).withColumn("any", F.greatest("gap_changed", "count_changed", "sum_changed"))
    in_time = lambda c: F.sum((1 - F.col("late")) * F.col(c)).cast("long")
    return flags.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("late").cast("long").alias("late_payments"),
        *[in_time(c).alias(c) for c in ("gap_changed", "count_changed", "sum_changed")], in_time("any").alias("any_changed"),
        F.sum(F.col("late") * F.col("any")).cast("long").alias("late_changed"))


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed models' inputs on live payments with the payment history and show which have drifted."""
    src = Inputs(spark, data_dir)
    year = encoders.reference_year(src.labelled_with("payment_time"))
    history = src.payments_with("payment_time", "client_id", "card_id", "merchant_id", "amount", "use_chip", "errors").where(F.col("payment_time").isNotNull())
    history = scorer_rows(history, src, "payment_time", F.col("errors").isNull()).where("is_valid = 1")
    live = live_payments(src).withColumnRenamed("event_time", "payment_time").withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))
    categories = {f"{c}_value": F.col(c) for c in features.DEPLOYED_CATEGORICAL}

    def inputs(rows: DataFrame) -> DataFrame:
        rows = cut_lineage(rows)
        speed = velocity.client_velocity(rows.select("id", "client_id", "payment_time", "amount"))
        joined = rows.join(speed.drop("client_id"), "id").withColumns(categories)
        table = features.deployed_features(joined, year, keep=list(categories), label=None)
        return cut_lineage(table.select(*features.DEPLOYED_NUMERIC, *[F.col(v).alias(c) for v, c in zip(categories, features.DEPLOYED_CATEGORICAL)]))

    return distribution_drift(inputs(history), inputs(live), features.DEPLOYED_NUMERIC, features.DEPLOYED_CATEGORICAL)


# Reference SQL (DuckDB): every use of a merchant beside every later fraud of its card.
COMMON_PURCHASE_POINTS_SQL = "WITH " + TYPED_PAYMENTS_SQL + "," + TYPED_LABELS_SQL + """,
p AS (
  SELECT p.id, p.card_id, p.merchant_id, p.payment_time AS t, coalesce(l.is_fraud, 0) AS fraud
  FROM typed_payments p LEFT JOIN typed_labels l ON p.id = l.id WHERE p.payment_time IS NOT NULL
),
uses AS (SELECT merchant_id, card_id, min(t) AS first_use FROM p WHERE fraud = 0 GROUP BY merchant_id, card_id),
m AS (
  SELECT merchant_id, count(*) AS cards,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p f WHERE f.fraud = 1 AND f.card_id = u.card_id
                                        AND f.merchant_id <> u.merchant_id AND f.t > u.first_use)) AS later_defrauded
  FROM uses u GROUP BY merchant_id
)
SELECT merchant_id, cards, later_defrauded, later_defrauded / cards AS share,
       later_defrauded - cards * (SELECT sum(later_defrauded) / sum(cards) FROM m) AS excess
FROM m"""

# Every client that can be reached from each client over shared uses, step by step.
CARD_SHARING_RINGS_SQL = "WITH RECURSIVE " + TYPED_PAYMENTS_SQL + """,
shared AS (
  SELECT p.id, p.card_id, p.client_id, c.client_id AS owner, coalesce(l.target = 'Yes', false) AS fraud
  FROM typed_payments p JOIN (SELECT DISTINCT id, client_id FROM cards) c ON p.card_id = c.id
  LEFT JOIN (SELECT DISTINCT * FROM fraud_labels) l ON l.id = p.id
  WHERE p.client_id <> c.client_id
),
ties AS (SELECT client_id AS a, owner AS b FROM shared UNION SELECT owner, client_id FROM shared),
reached AS (SELECT a AS client_id, a AS other FROM ties UNION SELECT r.client_id, t.b FROM reached r JOIN ties t ON t.a = r.other),
ring AS (SELECT client_id, min(other) AS ring_id, count(*) AS ring_clients FROM reached GROUP BY client_id),
totals AS (
  SELECT r.ring_id, count(DISTINCT s.id) AS ring_uses, count(DISTINCT s.card_id) AS ring_cards,
         count(DISTINCT s.id) FILTER (WHERE s.fraud) AS ring_frauds
  FROM shared s JOIN ring r ON r.client_id = s.owner GROUP BY r.ring_id
)
SELECT client_id, ring_id, ring_clients, ring_uses, ring_cards, ring_frauds FROM ring JOIN totals USING (ring_id)"""
