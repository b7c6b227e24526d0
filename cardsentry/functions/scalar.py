"""Scalar Column expressions.

Every function returns a native Spark expression, so it runs inside
whole-stage code generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "strip_money", "money_whole", "money_decimal", "money_number", "magnitude", "binary_flag",
    "ordinal_code", "CARD_BRANDS", "CARD_TYPES", "tech_mismatch", "utilization_ratio",
    "income_ratio", "hour_of", "is_night", "pin_years_gap", "category_key", "state_key",
    "age_group", "debt_to_income", "parse_time", "parse_time_millis", "format_millis",
    "epoch_micros", "finite_or_zero", "is_json_object", "NO_GAP_SECONDS",
    "TIME_PATTERN", "MILLIS_PATTERN", "local_wall_clock",
]

# Card brand and card type codes of the baseline feature set, numbered in this order.
CARD_BRANDS = ["Visa", "Mastercard", "Discover", "Amex"]
CARD_TYPES = ["Credit", "Debit", "Debit (Prepaid)"]

# Gap reported when a payment has no earlier payment to measure from.
NO_GAP_SECONDS = 999999

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSS]"
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_money(c) -> Column:
    """Money text without '$', ',' and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"[$,]", ""), r"^\s+|\s+$", "")


def money_whole(c) -> Column:
    """Money text such as '$41,970' as a whole number; blank or unreadable is NULL."""
    return strip_money(c).try_cast("int")


def money_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Money text such as '$-77.00' as a signed decimal; blank or unreadable is NULL."""
    return strip_money(c).try_cast(f"decimal({precision},{scale})")


def money_number(c) -> Column:
    """Keep only digits, '.' and '-' of money text and read a double (raw event amount)."""
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "").try_cast("double")


def magnitude(c) -> Column:
    """Absolute amount, so refunds count by size."""
    return F.abs(_col(c))


def binary_flag(c, positive: str) -> Column:
    """1 when the text equals ``positive`` exactly, otherwise 0."""
    return F.when(_col(c) == F.lit(positive), 1).otherwise(0).cast("int")


def ordinal_code(c, categories: list[str]) -> Column:
    """Position of the value in ``categories`` from 0; unknown values are NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in categories]), _col(c))
    return F.when(pos > 0, pos - 1).cast("int")


def tech_mismatch(has_chip, use_chip) -> Column:
    """1 when a chip card was swiped instead of dipped."""
    return (F.when((_col(has_chip) == "YES") & (_col(use_chip) == "Swipe Transaction"), 1)
            .otherwise(0).cast("int"))


def utilization_ratio(amount, limit, zero_limit: str = "one") -> Column:
    """Amount over credit limit.

    ``zero_limit='one'`` divides by 1 when the limit is 0 or NULL; ``'zero'``
    gives a ratio of 0 instead.
    """
    lim = _col(limit).cast("double")
    amt = _col(amount).cast("double")
    missing = lim.isNull() | (lim == 0)
    if zero_limit == "zero":
        return F.when(missing, F.lit(0.0)).otherwise(amt / lim)
    return amt / F.when(missing, F.lit(1.0)).otherwise(lim)


def income_ratio(amount, income) -> Column:
    """Amount over (yearly income + 1)."""
    return F.try_divide(_col(amount).cast("double"), _col(income).cast("double") + 1.0)


def hour_of(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def is_night(ts) -> Column:
    """1 for hours 0 to 5."""
    return F.when(F.hour(_col(ts)).between(0, 5), 1).otherwise(0).cast("int")


def pin_years_gap(pin_year, reference_year) -> Column:
    return (_col(reference_year) - _col(pin_year)).cast("int")


def category_key(c) -> Column:
    """Numeric category (MCC, zip) as integer text; NULL stays NULL."""
    return _col(c).cast("double").cast("long").cast("string")


def state_key(c) -> Column:
    """Merchant state as a category; online merchants have none and read as 'Online'."""
    return F.coalesce(_col(c), F.lit("Online"))


def age_group(age) -> Column:
    """Age band; a NULL age falls through to '60+'."""
    a = _col(age)
    return (F.when(a < 20, "<20").when(a < 30, "20s").when(a < 40, "30s")
            .when(a < 50, "40s").when(a < 60, "50s").otherwise("60+"))


def debt_to_income(debt, income, scale: int = 5, percent: bool = False,
                   half_even: bool = False) -> Column:
    """Debt over income rounded to ``scale`` places; NULL when income is NULL or 0."""
    inc = _col(income).cast("double")
    ratio = F.try_divide(_col(debt).cast("double"), F.when(inc != 0, inc))
    if percent:
        ratio = ratio * 100.0
    return F.bround(ratio, scale) if half_even else F.round(ratio, scale)


def parse_time(c) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' with optional '.SSS' as a UTC timestamp; else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(TIME_PATTERN))


def parse_time_millis(c) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss.SSS' as a UTC timestamp; any other form is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(MILLIS_PATTERN))


def format_millis(ts) -> Column:
    return F.date_format(_col(ts), MILLIS_PATTERN)


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def finite_or_zero(c) -> Column:
    """NULL, NaN and +/-infinity become 0."""
    x = _col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def is_json_object(c, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON object (not an array, scalar or broken text).

    ``parsed`` may pass an already parsed variant of the same text. Readable JSON in braces is an object. Both ends of the
    text are looked at on their own, because one pattern for the whole text takes far longer than parsing it.
    """
    text = _col(c)
    parsed = F.try_parse_json(text) if parsed is None else parsed
    braces = F.regexp_like(text, F.lit(r"^\s*\{")) & F.regexp_like(text, F.lit(r"\}\s*$"))
    return F.coalesce(parsed.isNotNull() & braces, F.lit(False))


def local_wall_clock(zone: str) -> Column:
    """The current time as the wall clock of ``zone`` (processing-time stamp for outputs)."""
    return F.from_utc_timestamp(F.current_timestamp(), zone)
