"""Category encoders fitted on training rows and applied by join.

Encoding tables hold one row per category, so their size is bounded by the
category count, not by the payment volume. They are broadcast to the rows:
Spark estimates them as large as the rows they were counted from, and would
shuffle all rows once for each category column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import category_key, state_key

RISK_FEATURES = ["mcc", "merchant_state", "zip"]


def risk_category(feature: str, unknown_as_category: bool = False) -> Column:
    """Category text of a risk feature: integer text for MCC and zip, 'Online' for no state.

    With ``unknown_as_category`` a NULL MCC or zip is its own 'Unknown' category.
    """
    if feature == "merchant_state":
        return state_key(F.col("merchant_state"))
    key = category_key(F.col(feature))
    return F.coalesce(key, F.lit("Unknown")) if unknown_as_category else key


def fit_target_encoding(rows: DataFrame, label: str = "is_fraud",
                        features: list[str] = RISK_FEATURES,
                        unknown_as_category: bool = False) -> DataFrame:
    """Unsmoothed fraud rate per (feature, category), plus a 'global' row.

    Each payment contributes one (feature, category) pair per feature; the
    counts are combined map-side before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               risk_category(f, unknown_as_category).alias("category"))
                      for f in features])
    exploded = rows.select(F.col(label).alias("_y"), F.inline(pairs)).filter(F.col("category").isNotNull())
    per = exploded.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("frauds"))
    glob = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds")).select(
        F.lit("global").alias("feature"), F.lit(None).cast("string").alias("category"), "rows", "frauds")
    out = per.unionByName(glob)
    return out.withColumn("fraud_rate", F.when(F.col("rows") > 0, F.col("frauds") / F.col("rows"))
                          .cast("double"))


def global_rate(table: DataFrame) -> float | None:
    """The fitted overall fraud rate (one number, read once)."""
    row = table.filter(F.col("feature") == "global").select("fraud_rate").first()
    return None if row is None else row[0]


def apply_target_encoding(df: DataFrame, table: DataFrame, feature: str, out: str,
                          prior: float | None, unknown_as_category: bool = False) -> DataFrame:
    """Attach the fitted rate of ``feature`` as ``out``; unseen or NULL categories get ``prior``."""
    rates = table.filter(F.col("feature") == feature).select(
        F.col("category").alias(f"_cat_{out}"), F.col("fraud_rate").alias(f"_rate_{out}"))
    keyed = df.withColumn(f"_cat_{out}", risk_category(feature, unknown_as_category))
    joined = keyed.join(F.broadcast(rates), f"_cat_{out}", "left")
    value = F.coalesce(F.col(f"_rate_{out}"), F.lit(prior).cast("double"))
    return joined.withColumn(out, value).drop(f"_cat_{out}", f"_rate_{out}")


def fit_frequency_encoding(rows: DataFrame, col: str = "merchant_state") -> DataFrame:
    """Each category's share of the rows (NULL state read as 'Online').

    The total is summed over the per-category counts, a table bounded by the
    number of categories.
    """
    counts = rows.groupBy(state_key(F.col(col)).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(col, "rows", (F.col("rows") / total).cast("double").alias("share"))


def fit_label_encoding(rows: DataFrame, col: str = "merchant_state") -> DataFrame:
    """Distinct categories numbered from 0 in code-point order.

    The distinct values are few (states and countries); numbering them needs
    one ordered pass over that small set only.
    """
    distinct = rows.select(state_key(F.col(col)).alias(col)).distinct()
    return distinct.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias("code"))


def reference_year(rows: DataFrame, ts: str = "payment_time") -> int | None:
    """The latest calendar year among the rows' times (fitted once, saved with a model)."""
    row = rows.agg(F.max(F.year(F.col(ts))).alias("y")).first()
    return None if row is None else row["y"]


def _out_of_fold(rows: DataFrame, categories: dict[str, Column], label: str, fold: str, wanted: DataFrame | None = None) -> DataFrame:
    """Attach, for each output name, the other-fold fraud share of the row's category; to all ``rows`` or the ``wanted`` ones.

    All (output, category, fold) counts come from one exploded pass over
    ``rows``; the count table is bounded by categories x folds. A row whose
    category is NULL, or has no rows in other folds, gets the fraud share of
    all rows of other folds.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("_feature"), expr.cast("string").alias("_category"))
                      for name, expr in categories.items()])
    per = (rows.select(F.col(fold), F.col(label).alias("_y"), F.inline(pairs))
           .filter(F.col("_category").isNotNull())
           .groupBy("_feature", "_category", fold)
           .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_y") == 1).alias("_f")))
    cat_w = Window.partitionBy("_feature", "_category")
    other = per.select("_feature", "_category", fold,
                       (F.sum("_n").over(cat_w) - F.col("_n")).alias("_on"),
                       (F.sum("_f").over(cat_w) - F.col("_f")).alias("_of"))
    fold_tot = rows.groupBy(fold).agg(F.count(F.lit(1)).alias("_fn"), F.count_if(F.col(label) == 1).alias("_ff"))
    all_w = Window.partitionBy()
    other_n = F.sum("_fn").over(all_w) - F.col("_fn")
    prior = fold_tot.select(fold, ((F.sum("_ff").over(all_w) - F.col("_ff"))
                                   / F.when(other_n > 0, other_n)).cast("double").alias("_prior"))
    out = (rows if wanted is None else wanted).join(F.broadcast(prior), fold, "left")
    for name, expr in categories.items():
        side = other.filter(F.col("_feature") == name).select(
            F.col("_category").alias(f"_k_{name}"), fold, F.col("_on").alias(f"_on_{name}"),
            F.col("_of").alias(f"_of_{name}"))
        out = out.withColumn(f"_k_{name}", expr.cast("string")).join(F.broadcast(side), [f"_k_{name}", fold], "left")
        rate = F.when(F.col(f"_on_{name}") > 0, F.col(f"_of_{name}") / F.col(f"_on_{name}")).otherwise(F.col("_prior"))
        out = out.withColumn(name, rate.cast("double")).drop(f"_k_{name}", f"_on_{name}", f"_of_{name}")
    return out.drop("_prior")


def out_of_fold_rates(rows: DataFrame, label: str = "is_fraud", fold: str = "fold",
                      features: dict[str, str] | None = None) -> DataFrame:
    """Per row and risk feature: the fraud share among *other* folds' rows of the same category.

    No row ever sees its own label.
    """
    features = features or {"mcc": "mcc_rate", "merchant_state": "state_rate", "zip": "zip_rate"}
    return _out_of_fold(rows, {out: risk_category(f) for f, out in features.items()}, label, fold)


def fit_category_rates(rows: DataFrame, cols: list[str], label: str = "is_fraud") -> DataFrame:
    """Fraud rate per (feature, category text) for already-textual category columns, plus 'global'."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
                      for c in cols])
    per = (rows.select(F.col(label).alias("_y"), F.inline(pairs)).filter(F.col("category").isNotNull())
           .groupBy("feature", "category")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("frauds")))
    glob = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds")).select(
        F.lit("global").alias("feature"), F.lit(None).cast("string").alias("category"), "rows", "frauds")
    return per.unionByName(glob).withColumn(
        "fraud_rate", F.when(F.col("rows") > 0, F.col("frauds") / F.col("rows")).cast("double"))


def apply_category_rates(df: DataFrame, table: DataFrame, cols: list[str], prior: float | None,
                         suffix: str = "_rate") -> DataFrame:
    """Replace each category column's text by its fitted rate in ``<col><suffix>``."""
    for c in cols:
        rates = table.filter(F.col("feature") == c).select(
            F.col("category").alias(f"_k_{c}"), F.col("fraud_rate").alias(f"{c}{suffix}"))
        df = (df.withColumn(f"_k_{c}", F.col(c).cast("string")).join(F.broadcast(rates), f"_k_{c}", "left")
              .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(prior).cast("double")))
              .drop(f"_k_{c}"))
    return df


def oof_category_rates(rows: DataFrame, cols: list[str], label: str = "is_fraud", fold: str = "fold",
                       suffix: str = "_rate", wanted: DataFrame | None = None) -> DataFrame:
    """Out-of-fold version of :func:`apply_category_rates` for the rows the rates are fitted on, or the ``wanted`` ones of them."""
    return _out_of_fold(rows, {f"{c}{suffix}": F.col(c) for c in cols}, label, fold, wanted)
