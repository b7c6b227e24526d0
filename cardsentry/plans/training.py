"""Model training, threshold selection, bundles and batch scoring.

Training frames are stored in the shared working folder: the fitting loops
reuse them many times, and a lost executor then reads the stored rows again
instead of recomputing the whole plan.

Splits: test rows are always the 20% of the stratified 80/20 split; the 80%
is split again 75/25 into fitting rows and validation rows (60/20/20 overall),
so encoders, early monitoring and thresholds never see test rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import cached_property, partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import encoders, enrich, features, models, sampling, velocity
from cardsentry.operators.evaluation import cascade, curve_of_points, curve_points
from cardsentry.operators.features import DEPLOYED_CATEGORICAL, DEPLOYED_FEATURES, DEPLOYED_NUMERIC
from cardsentry.plans.features import FittedContext, deployed_rows, training_rows
from cardsentry.plans.inputs import Inputs
from cardsentry.plans.messages import CARD_ATTRS, CLIENT_ATTRS, MERCHANT_ATTRS
from cardsentry.session import cut_lineage, scoped_dir
from cardsentry.sources.sinks import file_names, path_exists, write_small_file, write_table

LOG = logging.getLogger(__name__)
MODEL_INPUTS = DEPLOYED_NUMERIC + [f"{c}_rate" for c in DEPLOYED_CATEGORICAL]
NUMERIC_CONTEXT = features.CONTEXT_FEATURES
TIER1_PRECISION = 0.99
TIER2_RECALL = 0.90
TIER1_PARAMS = {"trees": 60, "depth": 5, "learning_rate": 0.1}
TIER2_GRID = [{"trees": 40, "depth": 4, "learning_rate": 0.1},
              {"trees": 40, "depth": 6, "learning_rate": 0.1}]
SEARCH_GRID = [{"depth": d, "trees": t, "learning_rate": lr}
               for d in (3, 5) for t in (10, 20) for lr in (0.1, 0.3)]


#: Models that are fitted at the same time.
SIDE_BY_SIDE = 4


def side_by_side(jobs: list[Callable]) -> list:
    """The results of independent jobs, some of which run at the same time.

    A tree learner runs many short steps one after the other, which leave most of a cluster idle.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPool(min(SIDE_BY_SIDE, len(jobs))) as pool:
        running = [pool.apply_async(inheritable_thread_target(job)) for job in jobs]
        return [job.get() for job in running]


def three_way_split(labelled: DataFrame) -> DataFrame:
    """(id, is_fraud, payment_time, split) with split in train / validation / test (60/20/20 by class)."""
    first = cut_lineage(sampling.stratified_split(labelled.select("id", "is_fraud", "payment_time")))
    train = first.filter(F.col("split") == "train").drop("split")
    inner = sampling.stratified_split(train, cuts=[("train", 3, 4)], rest="validation", salt="validation")
    return inner.unionByName(first.filter(F.col("split") == "test"))


ROWS_PER_TRAINING_PARTITION = 200_000


def sized(df: DataFrame) -> DataFrame:
    """Cut a training frame from its lineage and give it partitions in proportion to its rows.

    Tree learners run several passes per tree; a small frame spread over many
    partitions spends its time on task overhead, a large one needs the spread.
    """
    return gathered(cut_lineage(df))


def gathered(stored: DataFrame) -> DataFrame:
    """Rows that are stored already, in partitions as ``sized`` gives them; nothing is written again."""
    wanted = max(1, -(-stored.count() // ROWS_PER_TRAINING_PARTITION))
    return stored.coalesce(wanted) if wanted < stored.rdd.getNumPartitions() else stored


def _label_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col("is_fraud") == 1).alias("p"), F.count_if(F.col("is_fraud") == 0).alias("q")).first()
    return row["p"], row["q"]


class ContextData:
    """Context feature rows with the three-way split, stored once for repeated fitting."""

    def __init__(self, src: Inputs):
        fit = FittedContext(src.keep("labelled"))
        table = features.context_features(training_rows(src), fit.encodings, fit.prior, fit.reference_year)
        split = three_way_split(src.labelled_with("payment_time"))
        self.table = cut_lineage(table.join(split.select("id", "split"), "id", "inner"))
        self.train = gathered(self.table.filter(F.col("split") == "train"))
        self.valid = gathered(self.table.filter(F.col("split") == "validation"))
        self.test = self.table.filter(F.col("split") == "test")

    def all_train(self) -> DataFrame:
        """The whole 80%, for models that need no validation rows."""
        return gathered(self.table.filter(F.col("split") != "test"))


def _boosted(data: ContextData, weight: str | None = "ratio", trees: int = 100, depth: int = 5,
             learning_rate: float = 0.1):
    p, q = _label_counts(data.train)
    pw = {"ratio": (q / p) if p else None, None: None}.get(weight, weight)
    return models.fit_gbt(data.train, NUMERIC_CONTEXT, trees=trees, depth=depth,
                          learning_rate=learning_rate, positive_weight=pw)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the context features (negatives-per-positive weight); test-row scores.

    The validation AUC after each added tree is written next to the model.
    """
    data = ContextData(Inputs(spark, data_dir))
    model = _boosted(data)
    path = scoped_dir(spark, "models", "boosted_trees", f"model-{uuid.uuid4().hex}", source=data_dir)
    model.save(path)
    curve = models.auc_after_each_tree(models.saved_trees(spark, path, model.treeWeights), data.valid, NUMERIC_CONTEXT)
    write_table(curve, scoped_dir(spark, "models", "boosted_trees", "validation_auc", source=data_dir))
    return models.score(model, data.test, NUMERIC_CONTEXT).select("id", "is_fraud", "score")


def _forest(data: ContextData, trees: int = 100, depth: int = 8):
    fit_rows = sampling.undersample(data.all_train())
    return models.fit_forest(fit_rows, NUMERIC_CONTEXT, trees=trees, depth=depth)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on undersampled context features; test-row scores."""
    data = ContextData(Inputs(spark, data_dir))
    return models.score(_forest(data), data.test, NUMERIC_CONTEXT).select("id", "is_fraud", "score")


def _logistic(data: ContextData):
    train = data.all_train()
    p, q = _label_counts(train)
    n = p + q
    return models.fit_logistic(train, NUMERIC_CONTEXT, positive_weight=n / (2 * p) if p else 1.0,
                               negative_weight=n / (2 * q) if q else 1.0)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression with balanced class weights; test-row scores."""
    data = ContextData(Inputs(spark, data_dir))
    return models.score(_logistic(data), data.test, NUMERIC_CONTEXT).select("id", "is_fraud", "score")


def train_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted, forest and logistic scores on test rows and their 2:1:1 vote."""
    data = ContextData(Inputs(spark, data_dir))
    test = data.test
    fitted = side_by_side([partial(fit, data) for fit in (_boosted, _forest, _logistic)])
    for name, model in zip(("boosted", "forest", "logistic"), fitted):
        test = models.score(model, test, NUMERIC_CONTEXT, out=name)
    return test.select("id", "is_fraud", "boosted", "forest", "logistic",
                       ((2 * F.col("boosted") + F.col("forest") + F.col("logistic")) / 4.0).alias("vote"))


class DeployedData:
    """The 18 deployed features with the three-way split and fitted category rates.

    Fitting rows carry out-of-fold rates; validation and test rows carry rates
    fitted on all fitting rows, the table saved in the bundle.
    """

    def __init__(self, src: Inputs):
        split = cut_lineage(three_way_split(src.keep("payments", "labelled").labelled_with("payment_time")))
        self.reference_year = encoders.reference_year(split.filter(F.col("split") == "train"))
        table = features.deployed_features(deployed_rows(src), self.reference_year)
        self._prepare(cut_lineage(table.join(split.select("id", "split"), "id", "inner")))

    def _prepare(self, table: DataFrame) -> None:
        train = table.filter(F.col("split") == "train")
        self.encodings = cut_lineage(encoders.fit_category_rates(train, DEPLOYED_CATEGORICAL))
        self.prior = encoders.global_rate(self.encodings)
        self.folded = cut_lineage(sampling.assign_folds(train))
        self.fit_rows = sized(self._rated(sampling.undersample(self.folded)))
        self.valid = sized(self.encode(table.filter(F.col("split") == "validation")))
        self.test = self.encode(table.filter(F.col("split") == "test"))

    def _rated(self, wanted: DataFrame | None = None) -> DataFrame:
        return encoders.oof_category_rates(self.folded, DEPLOYED_CATEGORICAL, wanted=wanted).drop("fold")

    @cached_property
    def train(self) -> DataFrame:
        """All fitting rows; most models learn from ``fit_rows``, a part of them."""
        return sized(self._rated())

    def encode(self, df: DataFrame) -> DataFrame:
        return encoders.apply_category_rates(df, self.encodings, DEPLOYED_CATEGORICAL, self.prior)


class PeriodData(DeployedData):
    """The same for one period: ``earlier`` payments are fitting and validation rows, ``period`` holds the test rows."""

    def __init__(self, earlier: DataFrame, period: DataFrame):
        split = sampling.stratified_split(earlier.select("id", "is_fraud"), cuts=[("train", 3, 4)], rest="validation", salt="validation")
        self.reference_year = encoders.reference_year(earlier)
        rows = earlier.join(split.select("id", "split"), "id").unionByName(period.withColumn("split", F.lit("test")))
        self._prepare(cut_lineage(features.deployed_features(rows, self.reference_year, keep=["id", "split"])))


def _curve(scored: DataFrame) -> DataFrame:
    """The precision-recall curve of scored rows, which are scored only once."""
    return curve_of_points(cut_lineage(curve_points(
        scored.select(F.lit("m").alias("model_name"), "score", F.col("is_fraud").alias("label")))))


def _threshold(scored: DataFrame, objective: str, target: float | None) -> float:
    curve = _curve(scored)
    t, _ = models.best_threshold(curve, objective, target)
    if t is None:
        fallback = "precision_at_recall" if objective == "recall_at_precision" else "recall_at_precision"
        t, _ = models.best_threshold(curve, fallback, 0.0)
    return 1.0 if t is None else float(t)


def _bundle_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return scoped_dir(spark, "bundles", name, source=data_dir)


def _save(spark, data: DeployedData, model, threshold: float, path: str, params: dict) -> None:
    meta = models.BundleMeta(kind="gbt", features=DEPLOYED_FEATURES, threshold=threshold,
                             reference_year=data.reference_year, prior=data.prior,
                             categorical=DEPLOYED_CATEGORICAL, params=params)
    models.save_bundle(spark, path, model, meta, data.encodings)


def _test_output(model, data: DeployedData, threshold: float) -> DataFrame:
    scored = models.score(model, data.test, MODEL_INPUTS)
    return scored.select("id", "is_fraud", "score",
                         (F.col("score") >= F.lit(threshold)).cast("int").alias("flagged"),
                         F.lit(threshold).alias("threshold"))


def fit_tier1(spark: SparkSession, data_dir: str, data: DeployedData | None = None, name: str = "tier1"):
    data = data or DeployedData(Inputs(spark, data_dir))
    model = models.fit_gbt(data.fit_rows, MODEL_INPUTS, **TIER1_PARAMS)
    threshold = _threshold(models.score(model, data.valid, MODEL_INPUTS), "recall_at_precision", TIER1_PRECISION)
    path = _bundle_path(spark, data_dir, name)
    _save(spark, data, model, threshold, path, TIER1_PARAMS)
    return model, threshold, data, path


def train_tier1_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking model: boosted trees on the deployed features, threshold for precision 0.99.

    Saves model, encoders, feature list, reference year and threshold as one bundle.
    """
    model, threshold, data, path = fit_tier1(spark, data_dir)
    reloaded, meta, _ = models.load_bundle(spark, path, DEPLOYED_FEATURES)
    return _test_output(reloaded, data, meta.threshold)


def _grid(data: DeployedData, rows: DataFrame, grid: list[dict], objective: str, target: float | None):
    """Train every combination on ``rows``; return trial records (failed trials logged and skipped) and models."""
    def trial(i: int, params: dict):
        try:
            model = models.fit_gbt(rows, MODEL_INPUTS, **params)
        except Exception:
            LOG.exception("trial %d with %s failed", i, params)
            return None
        t, value = models.best_threshold(_curve(models.score(model, data.valid, MODEL_INPUTS)), objective, target)
        return model, {"trial": i, **params, "objective_value": value, "threshold": t}

    done = [found for found in side_by_side([partial(trial, i, params) for i, params in enumerate(grid)]) if found]
    trials, fitted = [tr for _, tr in done], {tr["trial"]: model for model, tr in done}
    scored = [tr for tr in trials if tr["objective_value"] is not None]
    best = max(scored, key=lambda tr: (tr["objective_value"], -tr["trial"])) if scored else None
    return trials, fitted, best


def fit_tier2(spark: SparkSession, data_dir: str, data: DeployedData | None = None, name: str = "tier2"):
    data = data or DeployedData(Inputs(spark, data_dir))
    _, fitted, best = _grid(data, data.fit_rows, TIER2_GRID, "f1", None)
    choice = best["trial"] if best else min(fitted)
    model = fitted[choice]
    threshold = _threshold(models.score(model, data.valid, MODEL_INPUTS), "precision_at_recall", TIER2_RECALL)
    path = _bundle_path(spark, data_dir, name)
    _save(spark, data, model, threshold, path, TIER2_GRID[choice])
    return model, threshold, data, path


def train_tier2_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenge model: best-F1 candidate of a grid, threshold cut at recall 0.90 on validation rows."""
    model, threshold, data, path = fit_tier2(spark, data_dir)
    reloaded, meta, _ = models.load_bundle(spark, path, DEPLOYED_FEATURES)
    return _test_output(reloaded, data, meta.threshold)


def _period_result(data: PeriodData) -> tuple:
    """Blocked and challenged payments and frauds among the test rows of ``data``; an unreachable threshold flags nothing."""
    def first():
        model = models.fit_gbt(data.fit_rows, MODEL_INPUTS, **TIER1_PARAMS)
        return model, models.best_threshold(_curve(models.score(model, data.valid, MODEL_INPUTS)), "recall_at_precision", TIER1_PRECISION)[0]

    def second():
        _, fitted, best = _grid(data, data.fit_rows, TIER2_GRID, "f1", None)
        model = fitted[best["trial"] if best else min(fitted)]
        return model, models.best_threshold(_curve(models.score(model, data.valid, MODEL_INPUTS)), "precision_at_recall", TIER2_RECALL)[0]

    (tier1, t1), (tier2, t2) = side_by_side([first, second])
    scored = models.score(tier2, models.score(tier1, data.test, MODEL_INPUTS, out="p1"), MODEL_INPUTS, out="p2")
    reaches = lambda p, t: F.lit(False) if t is None else F.col(p) >= t
    blocked = reaches("p1", t1)
    challenged, fraud = ~blocked & reaches("p2", t2), F.col("is_fraud") == 1
    return tuple(scored.agg(*[F.count_if(c) for c in (blocked, blocked & fraud, challenged, challenged & fraud)]).first())


def _by_quarter(src: Inputs) -> tuple[DataFrame, list[tuple]]:
    """Labelled payments with their ``quarter``, and the quarters in order with their payments and frauds."""
    rows = cut_lineage(deployed_rows(src.keep("payments")).where(F.col("payment_time").isNotNull()).withColumn("quarter", F.date_trunc("quarter", "payment_time").cast("date")))
    counts = rows.groupBy("quarter").agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1))
    return rows, sorted(map(tuple, counts.collect()))  # one row a quarter


def walk_forward_backtest(spark: SparkSession, data_dir: str, first: int = 4) -> DataFrame:
    """Test the cascade as it would have run: each quarter's payments scored by models trained only on earlier quarters.

    One row per calendar quarter after the ``first`` ones. Encodings, reference year and thresholds come from earlier quarters
    too, and a payment's velocity only looks back, so later payments and labels never change a quarter's row. When the earlier
    quarters hold one class only, nothing can be trained and the last five columns are NULL.
    """
    rows, counts = _by_quarter(Inputs(spark, data_dir))

    def result(i: int, quarter, payments: int, frauds: int) -> tuple:
        seen, seen_frauds = (sum(c[k] for c in counts[:i]) for k in (1, 2))
        found = (None,) * 4
        if 0 < seen_frauds < seen:
            found = _period_result(PeriodData(rows.where(F.col("quarter") < quarter), rows.where(F.col("quarter") == quarter)))
        recall = (found[1] + found[3]) / frauds if frauds and found[0] is not None else None
        return quarter, seen, seen_frauds, payments, frauds, *found, recall

    out = side_by_side([partial(result, i, *counts[i]) for i in range(first, len(counts))])
    return spark.createDataFrame(out, "quarter_start date, train_payments long, train_frauds long, payments long, frauds long, blocked long, "
                                      "blocked_frauds long, challenged long, challenged_frauds long, caught_recall double")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both tiers on newer payments, compare them on the latest quarter, and put the better ones into service.

    'deployed' learns from all quarters before the last two, 'retrained' from all before the last; nothing is fitted on the
    last one. Tier 1 is judged by its highest recall at the blocking precision, tier 2 by its best F1. A candidate whose rows
    hold one class only can't be trained and has no quality. The scoring jobs use the winners from then on. Fewer than three
    quarters give no rows.
    """
    rows, counts = _by_quarter(Inputs(spark, data_dir))
    run, trials = uuid.uuid4().hex, []
    for candidate, back in (("deployed", 2), ("retrained", 1)) if len(counts) > 2 else ():
        quarter, payments, frauds = counts[-1]
        seen, seen_frauds = (sum(c[k] for c in counts[:-back]) for k in (1, 2))
        data = None
        if 0 < seen_frauds < seen:
            data = PeriodData(rows.where(F.col("quarter") < counts[-back][0]), rows.where(F.col("quarter") == quarter))
        for tier, fit, objective, target in ((1, fit_tier1, "recall_at_precision", TIER1_PRECISION), (2, fit_tier2, "f1", None)):
            quality = path = None
            if data:
                model, _, _, path = fit(spark, data_dir, data, f"candidates/{run}/{candidate}-tier{tier}")
                quality = float(models.best_threshold(_curve(models.score(model, data.test, MODEL_INPUTS)), objective, target)[1] or 0)
            trials.append((tier, candidate, seen, seen_frauds, payments, frauds, quality, path))
    out = []
    for tier in (1, 2):
        own = [t for t in trials if t[0] == tier]
        best = max(own, key=lambda t: -1 if t[6] is None else t[6], default=None)  # the first of equals, which is 'deployed'
        if best and best[7]:
            promote_bundle(spark, data_dir, f"tier{tier}", best[7])
        out += [(*t[:7], int(t is best)) for t in own]
    return spark.createDataFrame(out, "tier int, candidate string, train_payments long, train_frauds long, test_payments long, "
                                      "test_frauds long, quality double, in_service int")


def hyperparameter_search(spark: SparkSession, data_dir: str, objective: str = "f1",
                          target: float | None = None) -> DataFrame:
    """Every grid combination trained and compared on validation rows; the best is saved.

    ``objective`` is f1, recall_at_precision or precision_at_recall; the latter two reach for the tiers' own targets unless
    ``target`` is given.
    """
    if target is None:
        target = {"recall_at_precision": TIER1_PRECISION, "precision_at_recall": TIER2_RECALL}.get(objective)
    data = DeployedData(Inputs(spark, data_dir))
    trials, fitted, best = _grid(data, data.train, SEARCH_GRID, objective, target)
    if best is not None:
        _save(spark, data, fitted[best["trial"]], best["threshold"],
              _bundle_path(spark, data_dir, "search_best"), {k: best[k] for k in ("depth", "trees", "learning_rate")})
    rows = [(tr["trial"], tr["depth"], tr["trees"], float(tr["learning_rate"]),
             None if tr["objective_value"] is None else float(tr["objective_value"]),
             None if tr["threshold"] is None else float(tr["threshold"]),
             int(best is not None and tr["trial"] == best["trial"])) for tr in trials]
    return spark.createDataFrame(rows, "trial int, depth int, trees int, learning_rate double, "
                                       "objective_value double, threshold double, chosen int")


def _promotions(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The numbered files that each name the bundle put into service as tier ``name``, oldest first."""
    log = scoped_dir(spark, "bundles", "in-service", name, source=data_dir)
    return [f"{log}/{n}" for n in sorted(file_names(spark, log)) if n.isdigit()]


def promote_bundle(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    """Make the saved bundle at ``path`` the one that scoring jobs load as tier ``name``; one small file switches them."""
    number = len(_promotions(spark, data_dir, name))
    write_small_file(spark, scoped_dir(spark, "bundles", "in-service", name, f"{number:09d}", source=data_dir), path)


def tier_path(spark: SparkSession, data_dir: str, name: str, fit) -> str:
    """Where the tier's bundle in service for this data folder lies.

    That is the one promoted last, else the one that its training job saved, which is trained first if absent.
    """
    if promoted := _promotions(spark, data_dir, name):
        return spark.read.text(promoted[-1]).first()[0]
    path = _bundle_path(spark, data_dir, name)
    if not path_exists(spark, f"{path}/meta"):
        fit(spark, data_dir)
    return path


def tier_bundle(spark: SparkSession, data_dir: str, name: str, fit):
    """The tier's bundle in service, loaded (see ``tier_path``)."""
    return models.load_bundle(spark, tier_path(spark, data_dir, name, fit), DEPLOYED_FEATURES)


def both_tiers(spark: SparkSession, data_dir: str) -> list:
    """The bundles of tier 1 and tier 2 in service, loaded. If both are absent, they are trained from the same prepared rows."""
    fits = {"tier1": fit_tier1, "tier2": fit_tier2}
    if not any(_promotions(spark, data_dir, n) or path_exists(spark, f"{_bundle_path(spark, data_dir, n)}/meta") for n in fits):
        data = DeployedData(Inputs(spark, data_dir))
        side_by_side([partial(fit, spark, data_dir, data) for fit in fits.values()])
    return [tier_bundle(spark, data_dir, name, fit) for name, fit in fits.items()]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features of the tier 1 model, named from its saved feature list."""
    model, meta, _ = tier_bundle(spark, data_dir, "tier1", fit_tier1)
    return models.top_importances(model, meta.features, 5, spark)


def score_bundle(rows: DataFrame, bundle, out: str) -> DataFrame:
    """Probability of a saved bundle for rows carrying the 18 deployed features."""
    model, meta, enc = bundle
    encoded = encoders.apply_category_rates(rows, enc, meta.categorical, meta.prior)
    return models.score(model, encoded, MODEL_INPUTS, out=out).drop(*[f"{c}_rate" for c in meta.categorical])


def scorer_rows(events: DataFrame, src: Inputs, ts: str, error_ok) -> DataFrame:
    """Events with dimension attributes, validity and (for valid rows) client velocity."""
    looked = enrich.lookup_dimensions(events, src.cardholders, src.cards, src.merchants,
                                      CLIENT_ATTRS + ["num_credit_cards"], CARD_ATTRS, MERCHANT_ATTRS)
    ok = ((F.col("client_found") == 1) & (F.col("card_found") == 1) & (F.col("merchant_found") == 1) & error_ok)
    return looked.withColumn("is_valid", ok.cast("int"))


def history_features(src: Inputs, reference_year: int) -> tuple[DataFrame, DataFrame]:
    """The payment history with its validity, and the deployed features of its valid payments."""
    pay = src.payments_with("payment_time", "client_id", "card_id", "merchant_id", "amount", "use_chip", "errors")
    rows = cut_lineage(scorer_rows(pay, src, "payment_time", F.col("errors").isNull()))
    valid = rows.filter(F.col("is_valid") == 1)
    vel = velocity.client_velocity(valid.select("id", "client_id", "payment_time", "amount"))
    return rows, features.deployed_features(valid.join(vel.drop("client_id"), "id", "left"), reference_year, keep=["id"], label=None)


def score_history(spark: SparkSession, data_dir: str, tier1, tier2, keep_features: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the scored table of the payment history; return it and the deployed features of the valid payments.

    ``keep_features`` stores the features, for callers that go on with them.
    """
    rows, feats = history_features(Inputs(spark, data_dir), tier1[1].reference_year)
    if keep_features:
        feats = cut_lineage(feats)
    scored = score_bundle(score_bundle(feats, tier1, "p1"), tier2, "p2").select("id", "p1", "p2")
    out = rows.select("id", "is_valid").join(scored, "id", "left")
    severe, fraud = cascade(F.col("p1"), F.col("p2"), tier1[1].threshold, tier2[1].threshold)
    valid_flag = F.col("is_valid") == 1
    result = out.select("id", "is_valid", "p1", "p2",
                        F.when(valid_flag, severe).otherwise(0).alias("is_severe_fraud"),
                        F.when(valid_flag, fraud).otherwise(0).alias("is_fraud"))
    path = scoped_dir(spark, "tables", "scored_payments", source=data_dir)
    write_table(result, path)
    return spark.read.parquet(path), feats


def batch_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the payment history with the saved two-tier cascade and write the scored table."""
    return score_history(spark, data_dir, *both_tiers(spark, data_dir))[0]


def _anomaly_scores(spark: SparkSession, src: Inputs) -> DataFrame:
    from cardsentry.operators.anomaly import fit_isolation_forest, score_isolation_forest
    fit = FittedContext(src.keep("labelled"))
    table = features.context_features(training_rows(src), fit.encodings, fit.prior, fit.reference_year)
    split = sampling.stratified_split(src.labelled_with())
    table = cut_lineage(table.join(split.select("id", "split"), "id", "inner"))
    forest = fit_isolation_forest(table.filter(F.col("split") == "train"), features.ANOMALY_INPUTS)
    return score_isolation_forest(spark, table, forest, features.ANOMALY_INPUTS)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest strangeness of every labelled payment, fitted on training rows only."""
    return _anomaly_scores(spark, Inputs(spark, data_dir)).select("id", "anomaly_score")


def anomaly_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed features plus the anomaly score as a nineteenth feature."""
    src = Inputs(spark, data_dir).keep("payments", "labelled")
    year = encoders.reference_year(src.labelled_with("payment_time"))
    deployed = features.deployed_features(deployed_rows(src), year)
    scores = _anomaly_scores(spark, src).select("id", "anomaly_score")
    return deployed.join(scores, "id", "left").select("id", *DEPLOYED_FEATURES, "anomaly_score", "is_fraud")
