"""Model evaluation as DataFrame aggregates.

Inputs are scored rows ``(model_name, score, label)``. Every metric is an
aggregate grouped by model (partial aggregation before the shuffle), or is
derived from the precision-recall points, which are built with distributed
running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.ranking import descending_running_sums

# Operating thresholds of the deployed cascade: block tier and challenge tier.
TIER1_THRESHOLD = 0.99816559
TIER2_THRESHOLD = 0.56802705
DEFAULT_THRESHOLD = 0.5
MODEL_THRESHOLDS = {"tier1_boosted": TIER1_THRESHOLD, "tier2_boosted": TIER2_THRESHOLD}

# Threshold grids: a coarse one (0.50 to 0.95 by 0.05, then 0.96, 0.97, 0.98, 0.99,
# 0.995, 0.999) and a fine one over 0.80 to 0.99 by 0.01.
COARSE_GRID = [round(0.50 + 0.05 * i, 2) for i in range(10)] + [0.96, 0.97, 0.98, 0.99, 0.995, 0.999]
FINE_GRID = [round(0.80 + 0.01 * i, 2) for i in range(20)]
SWEEP_GRID = sorted(set(COARSE_GRID) | set(FINE_GRID) | {0.995, 0.999})

PRECISION_TARGETS = [0.90, 0.95, 0.98, 0.99, 0.995, 0.999]
RECALL_TARGETS = [0.90, 0.97]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def harmonic(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def scored_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with a label: NULL or NaN scores and unlabelled payments are left out."""
    return (scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))
            .join(labels.select(F.col("id").alias("payment_id"), F.col("is_fraud").alias("label")),
                  "payment_id", "inner")
            .select("model_name", "payment_id", "score", "label"))


def model_threshold(model: Column, thresholds: dict | None = None,
                    default: float = DEFAULT_THRESHOLD) -> Column:
    thresholds = MODEL_THRESHOLDS if thresholds is None else thresholds
    expr = None
    for name, value in thresholds.items():
        expr = (F.when(model == name, F.lit(value)) if expr is None
                else expr.when(model == name, F.lit(value)))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("double")


def with_metrics(df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from tn/fp/fn/tp columns (zero denominators give 0)."""
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return df.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", harmonic(F.col("precision"), F.col("recall")))


def confusion(scored: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Confusion counts per model at its operating threshold."""
    t = model_threshold(F.col("model_name"), thresholds)
    flagged = scored.withColumn("threshold", t).withColumn("pred", F.col("score") >= F.col("threshold"))
    pos, pred = F.col("label") == 1, F.col("pred")
    counts = flagged.groupBy("model_name").agg(
        F.first("threshold").alias("threshold"),
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"))
    return with_metrics(counts)


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = tn + fp + fn + tp
    base = conf.select("model_name", p1.alias("p1"), r1.alias("r1"), p0.alias("p0"),
                       r0.alias("r0"), s1.alias("s1"), s0.alias("s0"), total.alias("n"),
                       safe_ratio(tp + tn, total).alias("acc"))
    base = base.withColumn("f1_1", harmonic(F.col("p1"), F.col("r1"))).withColumn(
        "f1_0", harmonic(F.col("p0"), F.col("r0")))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def wavg(a, b):
        return safe_ratio(F.col(a) * F.col("s1") + F.col(b) * F.col("s0"), F.col("n"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", wavg("p1", "p0"), wavg("r1", "r0"), wavg("f1_1", "f1_0"), F.col("n")))
    return base.select("model_name", F.inline(rows))


def threshold_sweep(scored: DataFrame, grid: list[float] = SWEEP_GRID) -> DataFrame:
    """Confusion counts at every grid threshold, in one pass of conditional counts."""
    pos = F.col("label") == 1
    aggs = [F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n")]
    for i, t in enumerate(grid):
        passed = F.col("score") >= F.lit(t)
        aggs += [F.count_if(pos & passed).alias(f"_tp{i}"), F.count_if(~pos & passed).alias(f"_fp{i}")]
    wide = scored.groupBy("model_name").agg(*aggs)
    points = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                                F.col(f"_fp{i}").alias("fp")) for i, t in enumerate(grid)])
    long = wide.select("model_name", "_p", "_n", F.inline(points))
    counts = long.select("model_name", "threshold", (F.col("_n") - F.col("fp")).alias("tn"), "fp",
                         (F.col("_p") - F.col("tp")).alias("fn"), "tp")
    return with_metrics(counts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score of each model (ties form one point)."""
    return curve_of_points(curve_points(scored))


def curve_points(scored: DataFrame) -> DataFrame:
    """Positives and negatives at every distinct score of each model."""
    return scored.groupBy("model_name", F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("tp_at"), F.count_if(F.col("label") != 1).alias("fp_at"))


def curve_of_points(points: DataFrame) -> DataFrame:
    """The precision-recall curve of counted scores (see ``curve_points``), which are read several times."""
    cum = descending_running_sums(points, ["model_name"], "threshold", ["tp_at", "fp_at"])
    totals = points.groupBy("model_name").agg(F.sum("tp_at").alias("positives"), F.sum("fp_at").alias("negatives"))
    out = cum.join(totals, "model_name", "left")
    return out.select(
        "model_name", "threshold", F.col("cum_tp_at").alias("tp"), F.col("cum_fp_at").alias("fp"),
        safe_ratio(F.col("cum_tp_at"), F.col("cum_tp_at") + F.col("cum_fp_at")).alias("precision"),
        safe_ratio(F.col("cum_tp_at"), F.col("positives")).alias("recall"),
        "tp_at", "fp_at", "positives", "negatives")


def average_precision(curve: DataFrame) -> DataFrame:
    """Step-wise average precision: sum of precision times the recall gained at each point."""
    gain = safe_ratio(F.col("tp_at"), F.col("positives"))
    return curve.groupBy("model_name").agg(
        F.coalesce(F.sum(F.col("precision") * gain), F.lit(0.0)).alias("average_precision"))


def roc_auc(curve: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half."""
    above = F.col("tp") - F.col("tp_at")
    wins = F.col("fp_at").cast("double") * (above.cast("double") + F.col("tp_at") / 2.0)
    agg = curve.groupBy("model_name").agg(F.sum(wins).alias("_w"), F.first("positives").alias("_p"),
                                          F.first("negatives").alias("_n"))
    return agg.select("model_name", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                           F.col("_w") / F.col("_p") / F.col("_n"))
                      .cast("double").alias("roc_auc"))


def _best_per_target(curve: DataFrame, targets: list[float], cond, key_cols, target_name: str,
                     out_cols: list[str]) -> DataFrame:
    """For each target, the point maximising ``key_cols`` among points meeting ``cond``."""
    aggs = []
    for i, t in enumerate(targets):
        best = F.max(F.when(cond(t), F.struct(*key_cols, *[F.col(c) for c in out_cols])))
        aggs.append(best.alias(f"_b{i}"))
    wide = curve.groupBy("model_name").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias(target_name), F.col(f"_b{i}").alias("b"))
                     for i, t in enumerate(targets)])
    long = wide.select("model_name", F.inline(rows)).filter(F.col("b").isNotNull())
    return long.select("model_name", target_name, *[F.col(f"b.{c}").alias(c) for c in out_cols])


def best_recall_at_precision(curve: DataFrame, targets: list[float] = PRECISION_TARGETS) -> DataFrame:
    """Highest recall with precision >= target; ties go to the lowest threshold."""
    return _best_per_target(
        curve, targets, lambda t: F.col("precision") >= F.lit(t),
        [F.col("recall").alias("_k1"), (-F.col("threshold")).alias("_k2")], "target_precision",
        ["threshold", "precision", "recall"])


def best_precision_at_recall(curve: DataFrame, targets: list[float] = RECALL_TARGETS) -> DataFrame:
    """Highest precision with recall >= target; ties go to the lowest threshold."""
    return _best_per_target(
        curve, targets, lambda t: F.col("recall") >= F.lit(t),
        [F.col("precision").alias("_k1"), (-F.col("threshold")).alias("_k2")], "target_recall",
        ["threshold", "precision", "recall"])


def best_f1(curve: DataFrame, below: float = TIER1_THRESHOLD) -> DataFrame:
    """Best-F1 point per model overall ('all') and strictly below ``below`` ('below_tier1')."""
    f1 = harmonic(F.col("precision"), F.col("recall"))
    pts = curve.withColumn("f1", f1)
    key = F.struct(F.col("f1").alias("_k1"), (-F.col("threshold")).alias("_k2"), "threshold",
                   "precision", "recall", "f1")
    wide = pts.groupBy("model_name").agg(
        F.max(key).alias("_all"), F.max(F.when(F.col("threshold") < F.lit(below), key)).alias("_below"))
    rows = F.array(F.struct(F.lit("all").alias("scope"), F.col("_all").alias("b")),
                   F.struct(F.lit("below_tier1").alias("scope"), F.col("_below").alias("b")))
    long = wide.select("model_name", F.inline(rows)).filter(F.col("b").isNotNull())
    return long.select("model_name", "scope", "b.threshold", "b.precision", "b.recall", "b.f1")


def first_threshold(sweep: DataFrame, precision: float = 0.99,
                    grid: list[float] = COARSE_GRID) -> DataFrame:
    """Lowest grid threshold reaching ``precision`` with recall above 0."""
    ok = sweep.filter(F.col("threshold").isin(*grid) & (F.col("precision") >= precision)
                      & (F.col("recall") > 0))
    best = ok.groupBy("model_name").agg(F.min(F.struct("threshold", "precision", "recall")).alias("b"))
    return best.select("model_name", "b.threshold", "b.precision", "b.recall")


def leaderboard(sweep: DataFrame, k: int = 10, grid: list[float] = COARSE_GRID) -> DataFrame:
    """Best k (model, threshold) trials by precision, then recall."""
    order = [F.col("precision").desc(), F.col("recall").desc(), F.col("model_name").asc(),
             F.col("threshold").asc()]
    top = sweep.filter(F.col("threshold").isin(*grid)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "model_name", "threshold", "precision", "recall", "f1")


def top_scored(scores: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring payments of each model with rank and true label.

    The rank filter is planned as a per-group limit applied before the shuffle,
    so each task forwards at most k rows per model.
    """
    rows = (scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))
            .join(labels.select(F.col("id").alias("payment_id"), "is_fraud"), "payment_id", "left"))
    w = Window.partitionBy("model_name").orderBy(F.col("score").desc(), F.col("payment_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("model_name", F.col("rank").cast("int"), "payment_id", "score", "is_fraud")


def score_profile(scores: DataFrame) -> DataFrame:
    ok = F.col("score").isNotNull()
    return scores.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(ok).alias("scored"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"))


def per_payment_scores(scores: DataFrame, models: dict[str, str],
                       flag: str | None = None) -> DataFrame:
    """One row per payment with one score column per model (``alias -> model_name``).

    ``flag`` names a boolean column to carry as "any row of the payment had it".
    """
    aggs = [F.max(F.when(F.col("model_name") == name, F.col("score"))).alias(alias)
            for alias, name in models.items()]
    if flag:
        aggs.append(F.bool_or(flag).alias(flag))
    return scores.groupBy("payment_id").agg(*aggs)


def cascade(p1: Column, p2: Column, t1: float = TIER1_THRESHOLD, t2: float = TIER2_THRESHOLD):
    """(is_severe_fraud, is_fraud): block when p1 >= t1; fraud when blocked or p2 >= t2.

    A NULL or NaN score fails its test.
    """
    def passes(p, t):
        return F.coalesce((p >= F.lit(t)) & ~F.isnan(p), F.lit(False))

    severe = passes(p1, t1)
    fraud = severe | passes(p2, t2)
    return severe.cast("int"), fraud.cast("int")


def soft_vote(scores: list[Column], weights: list[float]) -> Column:
    """Weighted mean of probabilities; NULL when any input is NULL."""
    total = sum(weights)
    expr = None
    for s, w in zip(scores, weights):
        term = s * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr / F.lit(float(total))


def tier_report(payments: DataFrame, t1: float = TIER1_THRESHOLD,
                t2: float = TIER2_THRESHOLD) -> DataFrame:
    """Block, challenge and pass bands with frauds, innocents and costs per band.

    ``payments`` has one row per payment with ``p1``, ``p2`` and ``label``. One
    global aggregate counts every band in a single pass; the bands are then
    unpivoted into rows.
    """
    severe, _ = cascade(F.col("p1"), F.col("p2"), t1, t2)
    challenge = F.coalesce((F.col("p2") >= F.lit(t2)) & ~F.isnan("p2"), F.lit(False))
    band = F.when(severe == 1, "block").when(challenge, "challenge").otherwise("pass")
    fraud = F.col("label") == 1
    names = ["block", "challenge", "pass"]
    aggs = []
    for b in names:
        aggs += [F.count_if(F.col("band") == b).alias(f"{b}_n"),
                 F.count_if((F.col("band") == b) & fraud).alias(f"{b}_f")]
    wide = payments.withColumn("band", band).agg(*aggs)
    all_n = sum(F.col(f"{b}_n") for b in names)
    all_f = sum(F.col(f"{b}_f") for b in names)
    ch_f, ch_i = F.col("challenge_f"), F.col("challenge_n") - F.col("challenge_f")
    caught = safe_ratio(F.col("block_f") + ch_f, all_f)
    per_innocent = F.when(ch_i == 0, F.lit(None)).otherwise(ch_f / ch_i)
    per_million = F.when(all_n == 0, F.lit(None)).otherwise(ch_i / all_n * 1_000_000.0)
    none = F.lit(None).cast("double")

    def row(name, n, f, extra):
        return F.struct(
            F.lit(name).alias("band"), n.cast("long").alias("payments"), f.cast("long").alias("frauds"),
            (n - f).cast("long").alias("innocents"), safe_ratio(f, n).alias("precision"),
            safe_ratio(f, all_f).alias("fraud_share"), safe_ratio(n, all_n).alias("traffic_share"),
            extra[0].cast("double").alias("caught_recall"),
            extra[1].cast("double").alias("frauds_per_innocent_challenged"),
            extra[2].cast("double").alias("innocent_challenges_per_million"))

    rows = [row(b, F.col(f"{b}_n"), F.col(f"{b}_f"), (none, none, none)) for b in names]
    rows.append(row("total", all_n, all_f, (caught, per_innocent, per_million)))
    return wide.select(F.inline(F.array(*rows)))
