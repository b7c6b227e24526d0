import pytest

from cardsentry.functions import money_decimal, money_whole, parse_time
from cardsentry.plans import loading, messages, rollups
from tests.conftest import assert_same, duck, spark_pdf

CASES = [
    (loading.load_cardholders, loading.LOAD_CARDHOLDERS_SQL),
    (loading.load_cards, loading.LOAD_CARDS_SQL),
    (loading.load_merchants, loading.LOAD_MERCHANTS_SQL),
    (loading.load_payments, loading.LOAD_PAYMENTS_SQL),
    (loading.load_fraud_labels, loading.LOAD_FRAUD_LABELS_SQL),
    (loading.labelled_payments, loading.LABELLED_PAYMENTS_SQL),
    (loading.training_enrichment, loading.TRAINING_ENRICHMENT_SQL),
    (loading.baseline_enrichment, loading.BASELINE_ENRICHMENT_SQL),
    (loading.raw_payment_events, loading.RAW_PAYMENT_EVENTS_SQL),
    (loading.column_profile, loading.COLUMN_PROFILE_SQL),
    (loading.class_balance, loading.CLASS_BALANCE_SQL),
    (loading.class_weights, loading.CLASS_WEIGHTS_SQL),
    (loading.integrity_violations, loading.INTEGRITY_VIOLATIONS_SQL),
    (messages.decode_payment_messages, messages.DECODE_PAYMENT_MESSAGES_SQL),
    (messages.enrich_payment_events, messages.ENRICH_PAYMENT_EVENTS_SQL),
    (messages.validate_payments, messages.VALIDATE_PAYMENTS_SQL),
    (messages.malformed_batch, messages.MALFORMED_MESSAGES_SQL),
    (rollups.hourly_merchant_rejects, rollups.HOURLY_MERCHANT_REJECTS_SQL),
    (rollups.historical_merchant_rollup, rollups.HISTORICAL_MERCHANT_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck(data_dir, sql))


def test_money_and_time_edges(spark):
    df = spark.createDataFrame([("$1,234.50", "2024-01-01 05:59:59"), ("$-77.00", "01/05/2023 10:00"),
                                ("", "2024-01-01 06:00:00.123"), (" $0 ", None)], "m string, t string")
    got = df.select(money_decimal("m").alias("d"), money_whole("m").alias("w"),
                    parse_time("t").alias("ts")).collect()
    assert [float(r.d) if r.d is not None else None for r in got] == [1234.5, -77.0, None, 0.0]
    assert [r.w for r in got] == [None, None, None, 0]
    assert got[1].ts is None and got[3].ts is None and got[2].ts.microsecond == 123000


def test_publish_round_trip(spark, sf001):
    import json
    out = loading.publish_raw_events(spark, sf001).collect()
    raw = loading.raw_payment_events(spark, sf001).collect()
    assert len(out) == len(raw)
    assert all(r.msg_key is not None for r in out)
    decoded = sorted((json.dumps(json.loads(r.msg_value), sort_keys=True), r.msg_key) for r in out)
    expected = sorted((json.dumps(r.asDict(), sort_keys=True), str(r.client_id)) for r in raw)
    assert decoded == expected


def test_dimension_loads_only_once(spark, sf001):
    first = loading.load_merchants(spark, sf001).count()
    again = loading.load_merchants(spark, sf001).count()
    assert first == again > 0


def test_labels_join_without_a_second_shuffle_of_payments(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loading.labelled_payments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # payments and labels, each by id
