import pytest

from cardsentry.operators import evaluation as ev
from cardsentry.plans import evaluation as jobs
from tests.conftest import assert_same, duck, spark_pdf

CASES = [
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.threshold_sweep, jobs.THRESHOLD_SWEEP_SQL),
    (jobs.pr_curve, jobs.PR_CURVE_SQL),
    (jobs.average_precision, jobs.AVERAGE_PRECISION_SQL),
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.first_threshold_at_precision, jobs.FIRST_THRESHOLD_AT_PRECISION_SQL),
    (jobs.best_recall_at_precision, jobs.BEST_RECALL_AT_PRECISION_SQL),
    (jobs.best_precision_at_recall, jobs.BEST_PRECISION_AT_RECALL_SQL),
    (jobs.best_f1_threshold, jobs.BEST_F1_THRESHOLD_SQL),
    (jobs.model_leaderboard, jobs.MODEL_LEADERBOARD_SQL),
    (jobs.top_suspicious_payments, jobs.TOP_SUSPICIOUS_PAYMENTS_SQL),
    (jobs.score_profile, jobs.SCORE_PROFILE_SQL),
    (jobs.soft_vote_scores, jobs.SOFT_VOTE_SCORES_SQL),
    (jobs.cascade_verdicts, jobs.CASCADE_VERDICTS_SQL),
    (jobs.tier_report, jobs.TIER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck(data_dir, sql))


def worked_example(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.6, 1), (5, 0.3, 0), (6, 0.1, 0)]
    return spark.createDataFrame([("m", pid, s, l) for pid, s, l in rows],
                                 "model_name string, payment_id long, score double, label int")


def test_worked_example_curve_metrics(spark):
    curve = ev.pr_curve(worked_example(spark))
    ap = ev.average_precision(curve).collect()[0]["average_precision"]
    auc = ev.roc_auc(curve).collect()[0]["roc_auc"]
    assert ap == pytest.approx(29 / 36)
    assert auc == pytest.approx(5 / 6)
    f1 = {r["scope"]: r for r in ev.best_f1(curve).collect()}
    assert f1["all"]["threshold"] == 0.6 and f1["all"]["f1"] == pytest.approx(6 / 7)
    rec = {r["target_precision"]: r["threshold"] for r in ev.best_recall_at_precision(
        curve, [0.99, 0.6]).collect()}
    assert rec == {0.99: 0.9, 0.6: 0.3}
    prec = ev.best_precision_at_recall(curve, [0.9]).collect()
    assert prec[0]["threshold"] == 0.6


def test_running_sums_are_exact_with_many_ranges(spark):
    pts = spark.range(0, 500).selectExpr("'m' as model_name", "cast(id % 97 as double) / 97 as threshold",
                                         "cast(id % 3 as long) as tp_at", "1L as fp_at")
    pts = pts.groupBy("model_name", "threshold").sum("tp_at", "fp_at").toDF(
        "model_name", "threshold", "tp_at", "fp_at")
    from cardsentry.operators.ranking import descending_running_sums
    got = {r["threshold"]: r["cum_tp_at"] for r in
           descending_running_sums(pts, ["model_name"], "threshold", ["tp_at"], ranges=16).collect()}
    local = {r["threshold"]: r["tp_at"] for r in pts.collect()}
    for t, v in got.items():
        assert v == sum(x for s, x in local.items() if s >= t)


def test_cascade_boundaries(spark):
    df = spark.createDataFrame([(ev.TIER1_THRESHOLD, 0.0), (0.5, ev.TIER2_THRESHOLD), (0.1, 0.1),
                                (None, None)], "p1 double, p2 double")
    severe, fraud = ev.cascade(df.p1, df.p2)
    got = [(r[0], r[1]) for r in df.select(severe, fraud).collect()]
    assert got == [(1, 1), (0, 1), (0, 0), (0, 0)]


def test_curve_of_no_scores_is_empty(spark):
    none = spark.createDataFrame([], "model_name string, payment_id long, score double, label int")
    assert ev.pr_curve(none).count() == 0


def test_auc_of_huge_classes_does_not_overflow(spark):
    points = spark.createDataFrame([("m", 0.9, 4 * 10**9, 0, 4 * 10**9, 0, 4 * 10**9, 4 * 10**9),
                                    ("m", 0.1, 4 * 10**9, 4 * 10**9, 0, 4 * 10**9, 4 * 10**9, 4 * 10**9)],
                                   "model_name string, threshold double, tp long, fp long, tp_at long, fp_at long, "
                                   "positives long, negatives long")
    assert ev.roc_auc(points).first().roc_auc == 1.0
