import random

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.calibration import isotonic_probabilities
from cardsentry.operators.cascade_choice import choose_thresholds
from cardsentry.plans import evaluation
from tests.conftest import assert_same, duck, spark_pdf

SCORED = "model_name string, score double, label int"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_calibrated_scores_equal_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_pdf(evaluation.calibrate_scores(spark, data_dir))
    assert_same(got, duck(data_dir, evaluation.CALIBRATE_SCORES_SQL))
    assert ((got.payments * got.probability).groupby(got.model_name).sum() - got.frauds.groupby(got.model_name).sum()).abs().max() < 1e-6


def test_neighbouring_scores_are_pooled(spark):
    rows = [("m", s, y) for s, y in [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.3, 0), (0.1, 0)]]
    for ranges in (1, 2, 5):
        got = {r.score: r.probability for r in isotonic_probabilities(spark.createDataFrame(rows, SCORED), ranges).collect()}
        assert got == {0.9: 1.0, 0.8: pytest.approx(2 / 3), 0.6: pytest.approx(2 / 3), 0.3: 0.0, 0.1: 0.0}
    assert isotonic_probabilities(spark.createDataFrame([], SCORED)).count() == 0


def best_pair(rows, target):
    """The best thresholds by trying every pair, with their counts."""
    reaches = lambda p, t: p is not None and p == p and p >= t
    values = [sorted({r[i] for r in rows if r[i] is not None and r[i] == r[i]}) for i in (0, 1)]
    found, frauds = [], sum(r[2] for r in rows)
    for t1 in values[0]:
        blocked = [r[2] for r in rows if reaches(r[0], t1)]
        if sum(blocked) / len(blocked) < 0.99:
            continue
        for t2 in values[1]:
            challenged = [r[2] for r in rows if not reaches(r[0], t1) and reaches(r[1], t2)]
            if (sum(blocked) + sum(challenged)) / frauds >= target:
                found.append((len(challenged) - sum(challenged), t1, t2, len(blocked), sum(blocked), len(challenged), sum(challenged)))
    return min(found)[1:] if found else None


def test_thresholds_equal_the_best_of_all_pairs(spark):
    draw = random.Random(5)
    met = 0
    for clean in (0.0, 0.3, 0.8, 1.0):
        rows = []
        for _ in range(70):
            fraud = int(draw.random() < 0.4)
            score = lambda: draw.choice([None, float("nan"), *[round(min(1.0, max(0.0, draw.gauss(0.3 + 0.5 * fraud * clean, 0.2))), 1)] * 12])
            rows.append((score(), score(), fraud))
        rows.append((1.5, 0.2, 1))
        got = {r[0]: tuple(r[1:]) for r in choose_thresholds(spark.createDataFrame(rows, "p1 double, p2 double, label int"), recalls=[0.3, 0.9, 0.97]).collect()}
        expected = {t: best for t in (0.3, 0.9, 0.97) if (best := best_pair(rows, t))}
        assert got == expected
        met += len(expected)
    assert met >= 4
    assert choose_thresholds(spark.createDataFrame([], "p1 double, p2 double, label int")).count() == 0


def test_chosen_thresholds_of_the_holdout(spark, sf001):
    rows = [(r.p1, r.p2, r.label) for r in evaluation._labelled_tiers(evaluation.Inputs(spark, sf001)).select("p1", "p2", "label").collect()]
    got = {r.target_recall: tuple(r[1:]) for r in evaluation.choose_cascade_thresholds(spark, sf001).collect()}
    assert got == {t: best for t in (0.9, 0.97) if (best := best_pair(rows, t))}
