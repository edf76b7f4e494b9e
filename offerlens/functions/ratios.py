"""Ratios that are NULL instead of infinite or NaN.

``try_divide`` returns NULL for a zero denominator, and NULL on either side
gives NULL, so a ratio never becomes infinity or NaN and never raises under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven preference ratios of the customer feature table:
# name -> (numerator, denominator).
PREFERENCE_RATIOS = {
    "offer_count_ratio": ("is_offer_tr_sum", "transaction_time_tr_count"),
    "offer_amount_ratio": ("amount_offer_sum", "amount_tr_sum"),
    "bogo_offer_ratio": ("bogo_offer_sum", "is_offer_tr_sum"),
    "discount_offer_ratio": ("discount_offer_sum", "is_offer_tr_sum"),
    "informational_offer_ratio": ("informational_offer_sum", "is_offer_tr_sum"),
    "social_offer_ratio": ("social_offer_sum", "is_offer_tr_sum"),
    "difficulty_offer_ratio": ("difficulty_offer_amax", "amount_offer_amax"),
}


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL side or a NaN input."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    num = F.when(~F.isnan(num), num)
    den = F.when(~F.isnan(den), den)
    return F.try_divide(num, den)


def with_ratio(df: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    """Adds ``name = numerator / denominator``."""
    return df.withColumn(name, safe_ratio(F.col(numerator), F.col(denominator)))


def preference_ratio_columns() -> dict[str, Column]:
    return {name: safe_ratio(F.col(n), F.col(d)) for name, (n, d) in PREFERENCE_RATIOS.items()}


def with_preference_ratios(df: DataFrame) -> DataFrame:
    """Adds the seven preference ratios in one projection."""
    return df.withColumns(preference_ratio_columns())
