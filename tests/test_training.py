import os
import threading

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import anomaly, evaluation as ev
from cardsentry.operators.features import DEPLOYED_FEATURES
from cardsentry.plans import inputs, training


def _auc_and_ap(df, score="score"):
    curve = ev.pr_curve(df.select(F.lit("m").alias("model_name"), F.col(score).alias("score"),
                                  F.col("is_fraud").alias("label")))
    auc = ev.roc_auc(curve).first()["roc_auc"]
    ap = ev.average_precision(curve).first()["average_precision"]
    rate = df.agg(F.avg("is_fraud")).first()[0]
    return auc, ap, rate


def test_vote_ensemble_laws(spark, sf01):
    out = training.train_vote_ensemble(spark, sf01).cache()
    rows = out.collect()
    assert rows
    for r in rows:
        assert abs(r.vote - (2 * r.boosted + r.forest + r.logistic) / 4) < 1e-12
        assert all(0.0 <= x <= 1.0 for x in (r.boosted, r.forest, r.logistic))
    auc, ap, rate = _auc_and_ap(out, "vote")
    assert auc > 0.5 and ap > rate


def test_batch_scoring_laws_and_reload(spark, sf01):
    first = training.batch_score_payments(spark, sf01)
    bad = first.filter((F.col("is_severe_fraud") > F.col("is_fraud")) | (F.col("is_fraud") > F.col("is_valid")))
    assert bad.count() == 0
    a = {r.id: (r.is_severe_fraud, r.is_fraud) for r in first.collect()}
    again = training.batch_score_payments(spark, sf01)
    b = {r.id: (r.is_severe_fraud, r.is_fraud) for r in again.collect()}
    assert a == b and len(a) == training.Inputs(spark, sf01).payments.count()


def test_isolation_forest_ranks_planted_outliers(spark):
    normal = spark.range(0, 2000).selectExpr("id", "cast(id % 50 as double) as a",
                                             "cast((id * 7) % 40 as double) as b")
    planted = spark.createDataFrame([(100000, 1e6, -1e6), (100001, -5e5, 9e5)], "id long, a double, b double")
    rows = normal.unionByName(planted)
    forest = anomaly.fit_isolation_forest(rows, ["a", "b"], trees=50)
    scored = anomaly.score_isolation_forest(spark, rows, forest, ["a", "b"]).orderBy(F.col("anomaly_score").desc())
    top = [r.id for r in scored.limit(2).collect()]
    assert sorted(top) == [100000, 100001]
    again = anomaly.score_isolation_forest(spark, rows, anomaly.fit_isolation_forest(rows, ["a", "b"], trees=50),
                                           ["a", "b"])
    s1 = {r.id: r.anomaly_score for r in scored.collect()}
    s2 = {r.id: r.anomaly_score for r in again.collect()}
    assert s1 == s2
    assert all(-0.5 < v <= 0.5 for v in s1.values())


def test_search_marks_one_best_trial(spark, sf001):
    out = training.hyperparameter_search(spark, sf001).collect()
    assert sum(r.chosen for r in out) <= 1
    chosen = [r for r in out if r.chosen == 1]
    if chosen:
        assert chosen[0].objective_value == max(r.objective_value for r in out if r.objective_value is not None)


def test_isolation_forest_ignores_partitions_at_any_size(spark):
    for rows in (300, 3000):  # below and above the size of the shared pool
        table = spark.range(rows).selectExpr("id", "cast(id % 50 as double) as a", "cast((id * 7) % 40 as double) as b")
        forests = [[tuple(map(str, r)) for r in anomaly.fit_isolation_forest(table.repartition(n), ["a", "b"], trees=5, sample_size=64)
                    .orderBy("tree").collect()] for n in (3, 7)]
        assert forests[0] == forests[1]


def test_forest_and_logistic_learn_from_all_train_rows(spark, sf001):
    data = training.ContextData(training.Inputs(spark, sf001))
    assert data.all_train().count() == data.train.count() + data.valid.count()
    for job in (training.train_random_forest, training.train_logistic):
        scores = [r.score for r in job(spark, sf001).collect()]
        assert len(scores) == data.test.count() and all(0 <= s <= 1 for s in scores)


def test_deployed_rows_read_merchants_where_the_scorer_does(spark, sf001):
    src = training.Inputs(spark, sf001)
    looked_up = {r.id: (r.mcc, r.merchant_state, r.zip) for r in src.merchants.collect()}
    for r in training.deployed_rows(src).select("merchant_id", "mcc", "merchant_state", "zip").collect():
        assert (r.mcc, r.merchant_state, r.zip) == looked_up.get(r.merchant_id, (None, None, None))


def test_walk_forward_looks_back_only(spark, sf001, tmp_path, monkeypatch):
    small = {"trees": 3, "depth": 3, "learning_rate": 0.3}
    monkeypatch.setattr(training, "TIER1_PARAMS", small)
    monkeypatch.setattr(training, "TIER2_GRID", [small])
    cut = "2024-07-01"
    for table in ("cardholders", "cards", "merchants", "fraud_labels"):
        os.symlink(f"{sf001}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{sf001}/payments.parquet").where(F.col("date") < cut).write.parquet(f"{tmp_path}/payments.parquet")
    whole, early = ({r.quarter_start: r for r in training.walk_forward_backtest(spark, d).collect()} for d in (sf001, str(tmp_path)))
    assert len(whole) == 4 and len(early) == 2
    first = min(whole)
    assert whole[first] == early[first]
    for r in whole.values():
        assert r.blocked_frauds <= r.blocked and r.challenged_frauds <= r.challenged and r.blocked + r.challenged <= r.payments
        assert r.caught_recall is None or r.caught_recall * r.frauds == pytest.approx(r.blocked_frauds + r.challenged_frauds)


def test_better_models_go_into_service(spark, sf001, tmp_path, monkeypatch):
    small = {"trees": 3, "depth": 3, "learning_rate": 0.3}
    monkeypatch.setattr(training, "TIER1_PARAMS", small)
    monkeypatch.setattr(training, "TIER2_GRID", [small])
    for table in ("cardholders", "cards", "merchants", "payments", "fraud_labels"):
        os.symlink(f"{sf001}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    training.promote_bundle(spark, str(tmp_path), "tier1", "an older bundle")
    rows = {(r.tier, r.candidate): r for r in training.retrain_and_promote(spark, str(tmp_path)).collect()}
    labelled = training.Inputs(spark, sf001).labelled
    for candidate, until in (("deployed", "2024-07-01"), ("retrained", "2024-10-01")):
        seen = labelled.where(F.col("payment_time") < until)
        for tier in (1, 2):
            r = rows[tier, candidate]
            assert (r.train_payments, r.train_frauds) == (seen.count(), seen.where("is_fraud = 1").count())
            assert r.test_payments == labelled.where("payment_time >= '2024-10-01'").count() and 0 <= r.quality <= 1
    for tier in (1, 2):
        old, new = rows[tier, "deployed"], rows[tier, "retrained"]
        assert (old.in_service, new.in_service) == ((0, 1) if new.quality > old.quality else (1, 0))
        winner = "retrained" if new.in_service else "deployed"
        assert f"/{winner}-tier{tier}" in spark.read.text(training._promotions(spark, str(tmp_path), f"tier{tier}")[-1]).first()[0]
        _, meta, _ = training.tier_bundle(spark, str(tmp_path), f"tier{tier}", None)  # needs no training
        assert meta.features == DEPLOYED_FEATURES


def test_nothing_is_promoted_without_frauds_or_quarters(spark, sf001, tmp_path):
    for table in ("cardholders", "cards", "merchants", "payments"):
        os.symlink(f"{sf001}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    labels = spark.read.parquet(f"{sf001}/fraud_labels.parquet").withColumn("target", F.lit("No"))
    labels.write.parquet(f"{tmp_path}/fraud_labels.parquet")
    rows = training.retrain_and_promote(spark, str(tmp_path)).collect()
    assert {(r.tier, r.candidate, r.quality, r.in_service) for r in rows} == {
        (tier, name, None, int(name == "deployed")) for tier in (1, 2) for name in ("deployed", "retrained")}
    assert not training._promotions(spark, str(tmp_path), "tier1")
    early = f"{tmp_path}/early"
    os.mkdir(early)
    for table in ("cardholders", "cards", "merchants", "fraud_labels"):
        os.symlink(f"{sf001}/{table}.parquet", f"{early}/{table}.parquet")
    spark.read.parquet(f"{sf001}/payments.parquet").where("date < '2023-06-20'").write.parquet(f"{early}/payments.parquet")
    assert training.retrain_and_promote(spark, early).count() == 0


def test_scoring_prepares_rows_once_for_both_tiers(spark, sf001, tmp_path, monkeypatch):
    small = {"trees": 2, "depth": 2, "learning_rate": 0.3}
    monkeypatch.setattr(training, "TIER1_PARAMS", small)
    monkeypatch.setattr(training, "TIER2_GRID", [small, {**small, "depth": 3}])
    for table in ("cardholders", "cards", "merchants", "payments", "fraud_labels"):
        os.symlink(f"{sf001}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    made, prepare = [], training.DeployedData._prepare
    monkeypatch.setattr(training.DeployedData, "_prepare", lambda self, table: (made.append(1), prepare(self, table))[1])
    scored = training.batch_score_payments(spark, str(tmp_path))
    assert len(made) == 1 and scored.count() == training.Inputs(spark, sf001).payments.count()


def test_independent_jobs_run_together_and_keep_their_order():
    meet = threading.Barrier(2, timeout=20)
    assert training.side_by_side([lambda: (meet.wait(), "a")[1], lambda: (meet.wait(), "b")[1]]) == ["a", "b"]
    assert training.side_by_side([]) == []


def test_pool_is_cut_before_its_last_sort(spark, monkeypatch):
    rows = spark.range(20_000).repartition(8)
    plain = [r.id for r in rows.orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(500).collect()]
    sorted_rows, order = [], type(rows).orderBy
    monkeypatch.setattr(type(rows), "orderBy", lambda self, *by: (sorted_rows.append(self.count()), order(self, *by))[1])
    assert [r.id for r in anomaly.smallest_hashes(rows, 1, 500).collect()] == plain
    assert 500 <= sorted_rows[0] < 600
    assert anomaly.smallest_hashes(rows, 1, 30_000).count() == 20_000


def test_fitting_rows_carry_rates_of_all_rows_but_only_they_are_stored(spark, sf001):
    data = training.DeployedData(training.Inputs(spark, sf001))
    assert "train" not in vars(data)
    assert 0 < data.fit_rows.count() < data.train.count()
    assert data.fit_rows.exceptAll(data.train).isEmpty()


def test_training_rows_are_parsed_once(spark, sf001, monkeypatch):
    parsed, parse = [], inputs.loaders.type_payments
    monkeypatch.setattr(inputs.loaders, "type_payments", lambda *a: (parsed.append(1), parse(*a))[1])
    for prepare in (training.ContextData, training.DeployedData, training._by_quarter):
        parsed.clear()
        prepare(inputs.Inputs(spark, sf001))
        assert len(parsed) == 1
