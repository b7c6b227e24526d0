import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.drift import distribution_drift
from cardsentry.operators.lateness import velocity_changes
from cardsentry.plans import reports
from cardsentry.plans.inputs import Inputs
from tests.conftest import assert_same, duck, spark_pdf

START = datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_common_purchase_points_equal_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_pdf(reports.common_purchase_points(spark, data_dir))
    assert_same(got, duck(data_dir, reports.COMMON_PURCHASE_POINTS_SQL), rel=1e-9)
    assert abs(got.excess.sum()) < 1e-6


def live_values(p, known):
    """Gap in whole seconds, 24-hour count and hourly amount of ``p`` among the ``known`` payments, by plain comparison."""
    pid, t, amount, _ = p
    before = [q for q in known if (q[1], q[0]) < (t, pid)]
    gap = (t - max(q[1] for q in before)) // timedelta(seconds=1) if before else 999999
    paid = [q for q in [*before, p] if q[2] is not None]
    return gap, sum(q[1] > t - timedelta(days=1) for q in paid), sum(round(abs(q[2]) * 100) for q in paid if q[1] > t - timedelta(hours=1))


def replay(payments):
    """(late, gap, count and sum changed) of each payment of one client, by replaying the deliveries."""
    out = {}
    for i, p in enumerate(ordered := sorted(payments, key=lambda p: p[3])):
        live, batch = live_values(p, ordered[:i]), live_values(p, ordered)
        out[p[0]] = (int(any(q[1] > p[1] for q in ordered[:i])), *[int(a != b) for a, b in zip(live, batch)])
    return out


def test_velocity_changes_equal_a_replay(spark):
    draw = random.Random(3)
    rows, expected = [], {}
    for client in range(40):
        own = []
        for k in range(draw.randrange(1, 50)):
            # Made-up payments with many ties, gaps of under a second and of days, zero and missing amounts.
            t = START + timedelta(minutes=draw.choice([0, 1, 30, 61, 1440, 1441, 5000]) * draw.randrange(3), milliseconds=draw.choice([0, 0, 400, 900]))
            own.append((client * 100 + k, t, draw.choice([None, 0.0, 5.0, -7.5]), draw.randrange(10 ** 9)))
        expected |= replay(own)
        rows += [(p[0], client, *p[1:]) for p in own]
    # Two payments of a client whose true gap equals the value for no gap.
    pair = [(90001, START, 1.0, 2), (90002, START + timedelta(seconds=999999), 1.0, 1)]
    expected |= replay(pair)
    rows += [(p[0], 900, *p[1:]) for p in pair]
    table = spark.createDataFrame(rows, "id long, client_id long, event_time timestamp, amount double, delivery long")
    got = {r.id: (r.late, r.gap_changed, r.count_changed, r.sum_changed) for r in velocity_changes(table).collect()}
    assert got == expected
    assert {sum(v[i] for v in got.values()) > 5 for i in range(4)} == {True}
    in_order = table.drop("delivery").withColumn("delivery", F.unix_micros("event_time") * 1000 + F.col("id") % 100)
    assert velocity_changes(in_order).agg(F.sum(F.col("late") + F.col("gap_changed") + F.col("count_changed") + F.col("sum_changed"))).first()[0] == 0


def test_stream_report_adds_up(spark, sf01):
    out = reports.velocity_stream_vs_batch_report(spark, sf01).cache()
    assert out.agg(F.sum("payments")).first()[0] == reports.live_payments(Inputs(spark, sf01)).count()
    assert out.where("any_changed > payments - late_payments or late_changed > late_payments or gap_changed > any_changed").count() == 0
    assert out.agg(F.sum("any_changed")).first()[0] > 0


def test_drift_equals_a_plain_comparison(spark):
    draw = random.Random(8)
    sides = [[(float(draw.choice([0, 0, 1, draw.gauss(shift, 2)])), draw.choice(["a", "b", None, "c"][:n])) for _ in range(size)]
             for shift, n, size in ((0, 4, 700), (1, 3, 300))]
    history, live = (spark.createDataFrame(rows, "x double, kind string") for rows in sides)
    got = {r.feature: r for r in distribution_drift(history, live, ["x"], ["kind"]).collect()}
    share = lambda rows, test: sum(map(test, rows)) / len(rows)
    largest = max(abs(share(sides[0], lambda r: r[0] <= v) - share(sides[1], lambda r: r[0] <= v)) for v, _ in sides[0] + sides[1])
    assert got["x"].drift == pytest.approx(largest, abs=1e-12)
    assert got["x"].live_mean == pytest.approx(sum(r[0] for r in sides[1]) / 300)
    assert got["kind"].drift == pytest.approx(sum(abs(share(sides[0], lambda r: r[1] == k) - share(sides[1], lambda r: r[1] == k)) for k in ("a", "b", "c", None)) / 2)
    assert got["kind"].history_mean is None
    assert {r.drift for r in distribution_drift(history, history, ["x"], ["kind"]).collect()} == {0.0}
    assert [r.drift for r in distribution_drift(history, live.limit(0), ["x"], ["kind"]).collect()] == [None, None]


def test_input_drift_covers_all_model_inputs(spark, sf001):
    rows = {r.feature: r for r in reports.input_drift_report(spark, sf001).collect()}
    assert len(rows) == 18 and all(0 <= r.drift <= 1 for r in rows.values())
    assert rows["mcc"].history_mean is None and rows["amount"].history_mean > 0


def test_drift_looks_payments_up_once(spark, sf001, monkeypatch):
    plans, speed = [], reports.velocity.client_velocity
    monkeypatch.setattr(reports.velocity, "client_velocity", lambda rows: (plans.append(rows._jdf.queryExecution().toString()), speed(rows))[1])
    reports.input_drift_report(spark, sf001)
    assert len(plans) == 2 and not any("Join" in p for p in plans)
