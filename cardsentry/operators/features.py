"""Feature sets built from enriched payments.

One builder per feature set; batch training and the live scorer call the same
builders, so a feature means the same thing on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import (CARD_BRANDS, CARD_TYPES, category_key,
                                  debt_to_income, finite_or_zero, hour_of, income_ratio, is_night,
                                  ordinal_code, pin_years_gap, state_key, tech_mismatch,
                                  utilization_ratio)
from cardsentry.operators.encoders import apply_target_encoding

DEPLOYED_NUMERIC = ["amount", "utilization_ratio", "amount_income_ratio", "tech_mismatch",
                    "pin_years_gap", "num_credit_cards", "hour", "is_night", "time_diff_seconds",
                    "count_24h", "sum_amt_1h", "current_age", "credit_score"]
DEPLOYED_CATEGORICAL = ["mcc", "merchant_state", "zip", "use_chip", "card_brand"]
DEPLOYED_FEATURES = DEPLOYED_NUMERIC + DEPLOYED_CATEGORICAL

CONTEXT_FEATURES = ["amount", "utilization_ratio", "amount_income_ratio", "tech_mismatch",
                    "pin_years_gap", "num_credit_cards", "hour", "is_night", "mcc_risk",
                    "state_risk", "zip_risk", "current_age", "credit_score"]
VELOCITY_FEATURES = CONTEXT_FEATURES + ["time_diff_seconds", "count_24h", "sum_amt_1h"]
COMPACT_FEATURES = ["amount", "utilization_ratio", "mcc_risk", "zip_risk", "merchant_state_risk",
                    "tech_mismatch", "pin_years_gap", "card_time_diff_seconds", "card_count_24h",
                    "hour", "is_night", "current_age", "credit_score"]
BASELINE_FEATURES = ["amount", "state_code", "current_age", "is_male", "debt_income_pct",
                     "card_brand_code", "card_type_code", "pin_years_gap", "state_freq"]
ANOMALY_INPUTS = ["amount", "utilization_ratio", "amount_income_ratio", "pin_years_gap", "hour",
                  "num_credit_cards", "current_age", "credit_score", "tech_mismatch"]

INT_FEATURES = {"tech_mismatch", "pin_years_gap", "num_credit_cards", "hour", "is_night",
                "current_age", "credit_score"}


def _zero_int(c: Column) -> Column:
    return F.coalesce(c.cast("int"), F.lit(0))


def base_ratios(amount: str = "amount", ts: str = "payment_time",
                reference_year: int | None = None) -> dict[str, Column]:
    """Ratios, chip mismatch, PIN age and time of day shared by the numeric feature sets."""
    amt = F.abs(F.col(amount)).cast("double")
    return {
        "amount": amt,
        "utilization_ratio": utilization_ratio(amt, F.col("credit_limit")),
        "amount_income_ratio": income_ratio(amt, F.col("yearly_income")),
        "tech_mismatch": tech_mismatch("has_chip", "use_chip"),
        "pin_years_gap": pin_years_gap(F.col("year_pin_last_changed"), F.lit(reference_year)),
        "hour": hour_of(ts),
        "is_night": is_night(ts),
    }


def finish(df: DataFrame, keep: list[str], features: list[str], label: str | None = "is_fraud") -> DataFrame:
    """Select features in order; remaining NULL, NaN and infinity become 0."""
    cols = [F.col(c) for c in keep]
    for f in features:
        cols.append((_zero_int(F.col(f)) if f in INT_FEATURES else finite_or_zero(F.col(f))).alias(f))
    if label:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols)


def with_risks(df: DataFrame, encodings: DataFrame, prior: float | None,
               names: dict[str, str] | None = None, unknown_as_category: bool = False) -> DataFrame:
    names = names or {"mcc": "mcc_risk", "merchant_state": "state_risk", "zip": "zip_risk"}
    for feature, out in names.items():
        df = apply_target_encoding(df, encodings, feature, out, prior, unknown_as_category)
    return df


def context_features(rows: DataFrame, encodings: DataFrame, prior: float | None,
                     reference_year: int | None) -> DataFrame:
    """The 13 context features (ratios, chip mismatch, PIN age, time, category risks)."""
    df = rows.withColumns(base_ratios(reference_year=reference_year))
    df = with_risks(df, encodings, prior)
    return finish(df, ["id"], CONTEXT_FEATURES)


def velocity_features(rows: DataFrame, velocity: DataFrame, encodings: DataFrame,
                      prior: float | None, reference_year: int | None) -> DataFrame:
    """The 16 features: context plus the client's gap, daily count and hourly amount."""
    df = rows.join(velocity.select("id", "time_diff_seconds", "count_24h", "sum_amt_1h"), "id", "left")
    df = df.withColumns(base_ratios(reference_year=reference_year))
    df = with_risks(df, encodings, prior)
    return finish(df, ["id"], VELOCITY_FEATURES)


def category_text(c: Column, numeric: bool = False) -> Column:
    """Category as the scorer reads it: integer text for numbers, 'Unknown' when missing."""
    text = category_key(c) if numeric else c.cast("string")
    return F.coalesce(text, F.lit("Unknown"))


def deployed_features(rows: DataFrame, reference_year: int | None, keep: list[str] = ("id",),
                      label: str | None = "is_fraud", ts: str = "payment_time") -> DataFrame:
    """The 18 deployed features in fixed order: 13 numbers (NULL to 0) then 5 category texts.

    ``rows`` carries the payment, cardholder, card and merchant attributes plus
    the client velocity columns.
    """
    df = rows.withColumns(base_ratios(ts=ts, reference_year=reference_year))
    cols = [F.col(c) for c in keep]
    for f in DEPLOYED_NUMERIC:
        cols.append(finite_or_zero(F.col(f)).alias(f))
    cols += [category_text(F.col("mcc"), numeric=True).alias("mcc"),
             state_key(F.col("merchant_state")).alias("merchant_state"),
             category_text(F.col("zip"), numeric=True).alias("zip"),
             category_text(F.col("use_chip")).alias("use_chip"),
             category_text(F.col("card_brand")).alias("card_brand")]
    if label:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols)


def compact_features(rows: DataFrame, card_velocity: DataFrame, encodings: DataFrame,
                     prior: float | None, reference_year: int | None) -> DataFrame:
    """The 13 compact features: per-card velocity and 'Unknown' as its own category."""
    df = rows.join(card_velocity.select("id", "card_time_diff_seconds", "card_count_24h"), "id", "left")
    df = df.withColumns(base_ratios(reference_year=reference_year))
    df = with_risks(df, encodings, prior, {"mcc": "mcc_risk", "zip": "zip_risk",
                                           "merchant_state": "merchant_state_risk"},
                    unknown_as_category=True)
    return finish(df, ["id"], COMPACT_FEATURES)


def baseline_features(rows: DataFrame, state_codes: DataFrame, state_shares: DataFrame) -> DataFrame:
    """The nine baseline features over baseline enrichment rows.

    The PIN reference is the latest PIN change year among the rows themselves.
    """
    keyed = rows.withColumn("_state", state_key(F.col("merchant_state")))
    codes = state_codes.select(F.col("merchant_state").alias("_state"), F.col("code").alias("state_code"))
    shares = state_shares.select(F.col("merchant_state").alias("_state"), F.col("share").alias("state_freq"))
    latest_pin = rows.agg(F.max("year_pin_last_changed")).first()[0]
    df = keyed.join(codes, "_state", "left").join(shares, "_state", "left")
    gender = F.col("gender")
    return df.select(
        "id", F.abs(F.col("amount")).cast("decimal(12,2)").alias("amount"), "state_code",
        "current_age",
        F.when(gender == "Male", 1).when(gender == "Female", 0).cast("int").alias("is_male"),
        debt_to_income(F.col("total_debt"), F.col("yearly_income"), scale=2, percent=True,
                       half_even=True).alias("debt_income_pct"),
        ordinal_code(F.col("card_brand"), CARD_BRANDS).alias("card_brand_code"),
        ordinal_code(F.col("card_type"), CARD_TYPES).alias("card_type_code"),
        (F.lit(latest_pin) - F.col("year_pin_last_changed")).cast("int").alias("pin_years_gap"),
        "state_freq", F.col("is_fraud").cast("int"))


