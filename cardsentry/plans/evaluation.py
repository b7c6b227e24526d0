"""Evaluation jobs over frozen model scores on a labelled holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import evaluation as ev
from cardsentry.operators.calibration import isotonic_probabilities
from cardsentry.operators.cascade_choice import choose_thresholds
from cardsentry.plans.inputs import Inputs


def _scored(src: Inputs) -> DataFrame:
    return ev.scored_rows(src.holdout, src.labels)


def _curve(src: Inputs) -> DataFrame:
    return ev.pr_curve(_scored(src))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 per model at its operating threshold."""
    return ev.confusion(_scored(Inputs(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics with accuracy and macro and weighted means, per model."""
    return ev.classification_report(ev.confusion(_scored(Inputs(spark, data_dir))))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics on the fixed 28-value threshold grid."""
    return ev.threshold_sweep(_scored(Inputs(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of each model."""
    return _curve(Inputs(spark, data_dir)).select("model_name", "threshold", "tp", "fp",
                                                  "precision", "recall")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise (uninterpolated) average precision per model."""
    return ev.average_precision(_curve(Inputs(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, ties counting one half."""
    return ev.roc_auc(_curve(Inputs(spark, data_dir)))


def first_threshold_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest coarse-grid threshold reaching precision 0.99 with some recall."""
    return ev.first_threshold(ev.threshold_sweep(_scored(Inputs(spark, data_dir))))


def best_recall_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precision target, the threshold with the highest recall (blocking tier pick)."""
    return ev.best_recall_at_precision(_curve(Inputs(spark, data_dir)))


def best_precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recall target, the threshold with the highest precision (challenge tier pick)."""
    return ev.best_precision_at_recall(_curve(Inputs(spark, data_dir)))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold per model, overall and strictly below the blocking threshold."""
    return ev.best_f1(_curve(Inputs(spark, data_dir)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best (model, coarse threshold) trials by precision, then recall."""
    return ev.leaderboard(ev.threshold_sweep(_scored(Inputs(spark, data_dir))))


def top_suspicious_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring payments of each model with rank and true label."""
    src = Inputs(spark, data_dir)
    return ev.top_scored(src.holdout, src.labels)


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-NULL scores, mean and maximum score per model."""
    return ev.score_profile(Inputs(spark, data_dir).holdout)


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-mean votes: boosted and forest 1:1; boosted, forest and logistic 2:1:1."""
    wide = ev.per_payment_scores(Inputs(spark, data_dir).holdout,
                                 {"b": "tier2_boosted", "f": "forest", "l": "logistic"})
    return wide.select("payment_id",
                       ev.soft_vote([F.col("b"), F.col("f")], [1, 1]).alias("vote_two"),
                       ev.soft_vote([F.col("b"), F.col("f"), F.col("l")], [2, 1, 1]).alias("vote_three"))


def cascade_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-tier verdicts per payment from its tier 1 and tier 2 scores."""
    tiers = Inputs(spark, data_dir).holdout.withColumn(
        "has_tier", F.col("model_name").isin("tier1_boosted", "tier2_boosted"))
    wide = ev.per_payment_scores(tiers, {"p1": "tier1_boosted", "p2": "tier2_boosted"},
                                 flag="has_tier")
    severe, fraud = ev.cascade(F.col("p1"), F.col("p2"))
    return (wide.filter(F.col("has_tier"))
            .select("payment_id", severe.alias("is_severe_fraud"), fraud.alias("is_fraud")))


def _labelled_tiers(src: Inputs) -> DataFrame:
    """One row per labelled payment with its tier 1 and tier 2 scores as ``p1`` and ``p2``."""
    tiers = src.holdout.filter(F.col("model_name").isin("tier1_boosted", "tier2_boosted"))
    wide = ev.per_payment_scores(tiers, {"p1": "tier1_boosted", "p2": "tier2_boosted"})
    return wide.join(src.labels.select(F.col("id").alias("payment_id"),
                                       F.col("is_fraud").alias("label")), "payment_id", "inner")


def tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block, challenge and pass bands of the cascade with frauds, innocents and costs."""
    return ev.tier_report(_labelled_tiers(Inputs(spark, data_dir)))


def choose_cascade_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cascade thresholds chosen together: enough fraud is caught and the fewest honest payments are challenged."""
    return choose_thresholds(_labelled_tiers(Inputs(spark, data_dir)))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud probability behind each score of each model, so that models can be compared and averaged."""
    return isotonic_probabilities(_scored(Inputs(spark, data_dir)))


# Reference SQL (DuckDB) for the evaluation jobs, over the source tables as views.
SCORED_ROWS_SQL = """
scored AS (
  SELECT s.model_name, s.payment_id, s.score,
         CASE WHEN l.target = 'Yes' THEN 1 ELSE 0 END AS label
  FROM holdout_scores s JOIN fraud_labels l ON s.payment_id = l.id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)"""

CONFUSION_COUNTS_SQL = SCORED_ROWS_SQL + """,
thr AS (
  SELECT *, (CASE model_name WHEN 'tier1_boosted' THEN 0.99816559
             WHEN 'tier2_boosted' THEN 0.56802705 ELSE 0.5 END)::DOUBLE AS threshold
  FROM scored
),
conf AS (
  SELECT model_name, any_value(threshold) AS threshold,
         count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp
  FROM thr GROUP BY model_name
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM conf
)"""

CONFUSION_MATRIX_SQL = "WITH " + CONFUSION_COUNTS_SQL + """
SELECT model_name, threshold, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

CLASSIFICATION_REPORT_SQL = "WITH " + CONFUSION_COUNTS_SQL + """,
c AS (
  SELECT model_name, precision AS p1, recall AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0,
         tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS acc
  FROM m
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM c
)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, n::BIGINT FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_name, 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p1 * s1 + p0 * s0) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r1 * s1 + r0 * s0) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f1_1 * s1 + f1_0 * s0) / n END, n::BIGINT FROM f"""

SWEEP_GRID_SQL = ("(SELECT unnest([" + ", ".join(repr(t) for t in ev.SWEEP_GRID)
                  + "])::DOUBLE AS threshold)")

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_ROWS_SQL + """,
models AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS p,
                  count(*) FILTER (WHERE label = 0) AS n FROM scored GROUP BY model_name),
grid AS """ + SWEEP_GRID_SQL + """,
cnt AS (
  SELECT m.model_name, g.threshold, any_value(m.p) AS p, any_value(m.n) AS n,
         count(s.score) FILTER (WHERE s.label = 1) AS tp,
         count(s.score) FILTER (WHERE s.label = 0) AS fp
  FROM models m CROSS JOIN grid g
  LEFT JOIN scored s ON s.model_name = m.model_name AND s.score >= g.threshold
  GROUP BY m.model_name, g.threshold
),
mm AS (
  SELECT model_name, threshold, n - fp AS tn, fp, p - tp AS fn, tp,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN p = 0 THEN 0.0 ELSE tp::DOUBLE / p END AS recall
  FROM cnt
)
SELECT model_name, threshold, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM mm"""

PR_POINTS_SQL = SCORED_ROWS_SQL + """,
pts AS (
  SELECT model_name, score AS threshold, count(*) FILTER (WHERE label = 1) AS tp_at,
         count(*) FILTER (WHERE label = 0) AS fp_at
  FROM scored GROUP BY model_name, score
),
cum AS (
  SELECT model_name, threshold, tp_at, fp_at,
         sum(tp_at) OVER w AS tp, sum(fp_at) OVER w AS fp,
         sum(tp_at) OVER (PARTITION BY model_name) AS pos,
         sum(fp_at) OVER (PARTITION BY model_name) AS neg
  FROM pts
  WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
  SELECT model_name, threshold, tp_at, fp_at, pos, neg, tp::BIGINT AS tp, fp::BIGINT AS fp,
         tp::DOUBLE / (tp + fp) AS precision,
         CASE WHEN pos = 0 THEN 0.0 ELSE tp::DOUBLE / pos END AS recall
  FROM cum
)"""

PR_CURVE_SQL = "WITH " + PR_POINTS_SQL + """
SELECT model_name, threshold, tp, fp, precision, recall FROM curve"""

AVERAGE_PRECISION_SQL = "WITH " + PR_POINTS_SQL + """
SELECT model_name,
       coalesce(sum(precision * CASE WHEN pos = 0 THEN 0.0 ELSE tp_at::DOUBLE / pos END), 0.0)
         AS average_precision
FROM curve GROUP BY model_name"""

ROC_AUC_SQL = "WITH " + PR_POINTS_SQL + """
SELECT model_name,
       CASE WHEN any_value(pos) > 0 AND any_value(neg) > 0
            THEN sum(fp_at * ((tp - tp_at) + tp_at / 2.0)) / (any_value(pos)::DOUBLE * any_value(neg))
       END AS roc_auc
FROM curve GROUP BY model_name"""

BEST_RECALL_AT_PRECISION_SQL = "WITH " + PR_POINTS_SQL + """,
targets AS (SELECT unnest([0.90, 0.95, 0.98, 0.99, 0.995, 0.999])::DOUBLE AS target_precision),
ranked AS (
  SELECT c.model_name, t.target_precision, c.threshold, c.precision, c.recall,
         row_number() OVER (PARTITION BY c.model_name, t.target_precision
                            ORDER BY c.recall DESC, c.threshold ASC) AS rn
  FROM curve c JOIN targets t ON c.precision >= t.target_precision
)
SELECT model_name, target_precision, threshold, precision, recall FROM ranked WHERE rn = 1"""

BEST_PRECISION_AT_RECALL_SQL = "WITH " + PR_POINTS_SQL + """,
targets AS (SELECT unnest([0.90, 0.97])::DOUBLE AS target_recall),
ranked AS (
  SELECT c.model_name, t.target_recall, c.threshold, c.precision, c.recall,
         row_number() OVER (PARTITION BY c.model_name, t.target_recall
                            ORDER BY c.precision DESC, c.threshold ASC) AS rn
  FROM curve c JOIN targets t ON c.recall >= t.target_recall
)
SELECT model_name, target_recall, threshold, precision, recall FROM ranked WHERE rn = 1"""

BEST_F1_THRESHOLD_SQL = "WITH " + PR_POINTS_SQL + """,
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM curve),
scoped AS (
  SELECT 'all' AS scope, * FROM f
  UNION ALL SELECT 'below_tier1', * FROM f WHERE threshold < 0.99816559
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, scope ORDER BY f1 DESC, threshold ASC) AS rn
  FROM scoped
)
SELECT model_name, scope, threshold, precision, recall, f1 FROM ranked WHERE rn = 1"""

COARSE_GRID_SQL = "[" + ", ".join(repr(t) for t in ev.COARSE_GRID) + "]"

FIRST_THRESHOLD_AT_PRECISION_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY threshold) AS rn
  FROM sweep WHERE list_contains(""" + COARSE_GRID_SQL + """, threshold)
    AND precision >= 0.99 AND recall > 0
)
SELECT model_name, threshold, precision, recall FROM ok WHERE rn = 1"""

MODEL_LEADERBOARD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY precision DESC, recall DESC, model_name ASC,
                                        threshold ASC) AS rank
  FROM sweep WHERE list_contains(""" + COARSE_GRID_SQL + """, threshold)
)
SELECT rank::INTEGER AS rank, model_name, threshold, precision, recall, f1
FROM ranked WHERE rank <= 10"""

TOP_SUSPICIOUS_PAYMENTS_SQL = """
WITH r AS (
  SELECT s.model_name, s.payment_id, s.score,
         CASE WHEN l.id IS NULL THEN NULL WHEN l.target = 'Yes' THEN 1 ELSE 0 END AS is_fraud,
         row_number() OVER (PARTITION BY s.model_name ORDER BY s.score DESC, s.payment_id ASC) AS rank
  FROM holdout_scores s LEFT JOIN fraud_labels l ON s.payment_id = l.id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)
SELECT model_name, rank::INTEGER AS rank, payment_id, score, is_fraud::INTEGER AS is_fraud
FROM r WHERE rank <= 10"""

SCORE_PROFILE_SQL = """
SELECT model_name, count(*) AS row_count, count(score) AS scored, avg(score) AS mean_score,
       max(score) AS max_score
FROM holdout_scores GROUP BY model_name"""

PER_PAYMENT_SCORES_SQL = """
wide AS (
  SELECT payment_id,
         max(score) FILTER (WHERE model_name = 'tier1_boosted') AS p1,
         max(score) FILTER (WHERE model_name = 'tier2_boosted') AS p2,
         max(score) FILTER (WHERE model_name = 'forest') AS f,
         max(score) FILTER (WHERE model_name = 'logistic') AS l,
         bool_or(model_name IN ('tier1_boosted', 'tier2_boosted')) AS has_tier
  FROM holdout_scores GROUP BY payment_id
)"""

SOFT_VOTE_SCORES_SQL = "WITH " + PER_PAYMENT_SCORES_SQL + """
SELECT payment_id, (p2 + f) / 2.0 AS vote_two, (2 * p2 + f + l) / 4.0 AS vote_three FROM wide"""

CASCADE_VERDICTS_SQL = "WITH " + PER_PAYMENT_SCORES_SQL + """
SELECT payment_id,
       (coalesce(p1 >= 0.99816559, false))::INTEGER AS is_severe_fraud,
       (coalesce(p1 >= 0.99816559, false) OR coalesce(p2 >= 0.56802705, false))::INTEGER AS is_fraud
FROM wide WHERE has_tier"""

TIER_REPORT_SQL = "WITH " + PER_PAYMENT_SCORES_SQL + """,
lab AS (
  SELECT w.*, CASE WHEN l.target = 'Yes' THEN 1 ELSE 0 END AS label,
         CASE WHEN coalesce(p1 >= 0.99816559, false) THEN 'block'
              WHEN coalesce(p2 >= 0.56802705, false) THEN 'challenge' ELSE 'pass' END AS band
  FROM wide w JOIN fraud_labels l ON w.payment_id = l.id WHERE w.has_tier
),
bands AS (SELECT unnest(['block', 'challenge', 'pass']) AS band),
per AS (
  SELECT b.band, count(lab.payment_id) AS payments, coalesce(sum(lab.label), 0) AS frauds
  FROM bands b LEFT JOIN lab ON lab.band = b.band GROUP BY b.band
),
tot AS (
  SELECT sum(payments) AS n, sum(frauds) AS f,
         sum(frauds) FILTER (WHERE band = 'block') AS bf,
         sum(frauds) FILTER (WHERE band = 'challenge') AS cf,
         sum(payments - frauds) FILTER (WHERE band = 'challenge') AS ci
  FROM per
),
allrows AS (
  SELECT band, payments, frauds, NULL::DOUBLE AS caught_recall,
         NULL::DOUBLE AS frauds_per_innocent_challenged,
         NULL::DOUBLE AS innocent_challenges_per_million FROM per
  UNION ALL
  SELECT 'total', n, f, CASE WHEN f = 0 THEN 0.0 ELSE (bf + cf)::DOUBLE / f END,
         CASE WHEN ci = 0 THEN NULL ELSE cf::DOUBLE / ci END,
         CASE WHEN n = 0 THEN NULL ELSE ci::DOUBLE / n * 1000000.0 END FROM tot
)
SELECT a.band, a.payments::BIGINT AS payments, a.frauds::BIGINT AS frauds,
       (a.payments - a.frauds)::BIGINT AS innocents,
       CASE WHEN a.payments = 0 THEN 0.0 ELSE a.frauds::DOUBLE / a.payments END AS precision,
       CASE WHEN t.f = 0 THEN 0.0 ELSE a.frauds::DOUBLE / t.f END AS fraud_share,
       CASE WHEN t.n = 0 THEN 0.0 ELSE a.payments::DOUBLE / t.n END AS traffic_share,
       a.caught_recall, a.frauds_per_innocent_challenged, a.innocent_challenges_per_million
FROM allrows a CROSS JOIN tot t"""

# For each score, the highest over all starts of the lowest fraud share from that start to any end at or above the score.
CALIBRATE_SCORES_SQL = "WITH " + SCORED_ROWS_SQL + """,
p AS (
  SELECT model_name, score, count(*) AS payments, sum(label)::BIGINT AS frauds,
         row_number() OVER (PARTITION BY model_name ORDER BY score) AS k
  FROM scored GROUP BY model_name, score
),
c AS (
  SELECT *, sum(payments) OVER w AS n, sum(frauds) OVER w AS f FROM p WINDOW w AS (PARTITION BY model_name ORDER BY score)
),
shares AS (
  SELECT a.model_name, a.k AS first, b.k AS last, (b.f - a.f + a.frauds) / (b.n - a.n + a.payments) AS share
  FROM c a JOIN c b ON a.model_name = b.model_name AND b.k >= a.k
),
lowest AS (
  SELECT model_name, first, last, min(share) OVER (PARTITION BY model_name, first ORDER BY last DESC) AS share FROM shares
)
SELECT p.model_name, p.score, p.payments, p.frauds, max(l.share) AS probability
FROM p JOIN lowest l ON l.model_name = p.model_name AND l.last = p.k
GROUP BY ALL"""
