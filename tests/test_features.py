from datetime import datetime

import pytest

from cardsentry.operators import velocity
from cardsentry.plans import features, inputs
from tests.conftest import assert_same, duck, spark_pdf

CASES = [
    (features.client_velocity, features.CLIENT_VELOCITY_SQL),
    (features.client_velocity_serving, features.CLIENT_VELOCITY_SERVING_SQL),
    (features.card_velocity, features.CARD_VELOCITY_SQL),
    (features.target_encodings, features.TARGET_ENCODINGS_SQL),
    (features.state_frequency_encoding, features.STATE_FREQUENCY_ENCODING_SQL),
    (features.state_label_encoding, features.STATE_LABEL_ENCODING_SQL),
    (features.pin_reference_year, features.PIN_REFERENCE_YEAR_SQL),
    (features.baseline_features, features.BASELINE_FEATURES_SQL),
    (features.context_features, features.CONTEXT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck(data_dir, sql))


def worked_payments(spark):
    rows = [(1, datetime(2024, 1, 1, 0, 0), "10"), (2, datetime(2024, 1, 1, 1, 0), "20"),
            (3, datetime(2024, 1, 1, 1, 0), "30"), (4, datetime(2024, 1, 2, 0, 0), "40"),
            (5, datetime(2024, 1, 4, 0, 0), "-5"), (6, datetime(2024, 1, 4, 0, 0), None)]
    return spark.createDataFrame([(i, 7, 9, t, a) for i, t, a in rows],
                                 "id long, client_id long, card_id long, payment_time timestamp, amount string"
                                 ).selectExpr("id", "client_id", "card_id", "payment_time",
                                              "cast(amount as decimal(12,2)) as amount")


def test_velocity_worked_case(spark):
    df = worked_payments(spark)
    got = {r.id: (r.time_diff_seconds, r.count_24h, float(r.sum_amt_1h))
           for r in velocity.client_velocity(df).collect()}
    assert got == {1: (999999, 1, 10.0), 2: (3600, 2, 20.0), 3: (0, 3, 50.0), 4: (82800, 3, 40.0),
                   5: (172800, 1, 5.0), 6: (0, 1, 5.0)}
    serving = {r.id: (r.time_diff_seconds, r.count_24h, float(r.sum_amt_1h))
               for r in velocity.client_velocity(df, serving=True).collect()}
    assert serving[2] == (3600, 2, 30.0) and serving[3] == (0, 3, 60.0)
    assert serving[5] == (999999, 1, -5.0)
    card = {r.id: (r.card_time_diff_seconds, r.card_count_24h) for r in velocity.card_velocity(df).collect()}
    assert card[2] == card[3] == (3600, 2)
    assert card[5] == card[6] == (172800, 1)


def test_deployed_table_shape(spark, sf001):
    from cardsentry.operators.features import DEPLOYED_FEATURES
    out = features.deployed_feature_table(spark, sf001)
    assert out.columns == ["id", *DEPLOYED_FEATURES, "is_fraud"]
    rows = out.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids)) == features.Inputs(spark, sf001).labelled.count()
    assert all(r.mcc != "" and r.zip is not None for r in rows)


def test_velocity_and_compact_sets_cover_training_rows(spark, sf001):
    n = features.Inputs(spark, sf001).labelled.count()
    for job in (features.velocity_feature_set, features.compact_features):
        out = job(spark, sf001)
        assert out.count() == n
        assert out.filter("amount is null").count() == 0


def test_compact_features_shuffle_only_the_columns_they_need(spark, sf001, monkeypatch):
    read, parse = [], inputs.loaders.type_payments
    monkeypatch.setattr(inputs.loaders, "type_payments", lambda *a: (read.append(parse(*a)), read[-1])[1])
    features.compact_features(spark, sf001)
    assert len(read) == 3 and not any("merchant_city" in r.columns for r in read)
    assert {"id", "card_id", "payment_time", "amount"} in [set(r.columns) for r in read]
