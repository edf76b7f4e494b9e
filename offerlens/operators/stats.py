"""Per-customer statistics and the customer feature table.

Three groups of statistics, each a ``groupBy('cid')`` that Spark combines
map-side, so even an account holding a large share of the log reaches the
shuffle as one partial row per input partition:

* purchase statistics over the credited purchases (``amount_tr_*``),
* receipt statistics over the flagged receipts (``*_rece_*``),
* response statistics over the responded receipts (``*_offer_*``).

``customer_stats`` computes all 25 in a single pass: purchases and receipts
are stacked into one table and aggregated once by customer, each statistic
looking only at its own rows.  A customer without a response keeps NULL in
all eleven response columns (never 0), and ``amin``/``amax``/``mean`` of
nothing are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import money_avg, money_sum
from offerlens.functions.ratios import PREFERENCE_RATIOS, preference_ratio_columns

PURCHASE_STATS = [
    "amount_tr_amin",
    "amount_tr_amax",
    "amount_tr_mean",
    "amount_tr_sum",
    "transaction_time_tr_count",
    "is_offer_tr_sum",
]
RECEIPT_STATS = [
    "received_time_rece_count",
    "bogo_rece_sum",
    "discount_rece_sum",
    "informational_rece_sum",
    "social_rece_sum",
    "difficulty_rece_amin",
    "difficulty_rece_amax",
    "difficulty_rece_mean",
]
RESPONSE_STATS = [
    "bogo_offer_sum",
    "discount_offer_sum",
    "informational_offer_sum",
    "social_offer_sum",
    "difficulty_offer_amin",
    "difficulty_offer_amax",
    "difficulty_offer_mean",
    "amount_offer_amin",
    "amount_offer_amax",
    "amount_offer_mean",
    "amount_offer_sum",
]
CUSTOMER_STATS = ["cid", *PURCHASE_STATS, *RECEIPT_STATS, *RESPONSE_STATS]
PROFILE_FEATURES = ["gender", "age", "income", "became_member_month", "became_member_year", "age_range", "income_range"]
CUSTOMER_FEATURES = [*CUSTOMER_STATS, *PROFILE_FEATURES, *PREFERENCE_RATIOS]


def _only(rows: Column, value: Column) -> Column:
    return F.when(rows, value)


def purchase_aggs(rows: Column | None = None) -> list[Column]:
    """Spend statistics over credited purchases (one row per distinct purchase)."""
    rows = F.lit(True) if rows is None else rows
    amount = _only(rows, F.col("amount"))
    return [
        F.min(amount).alias("amount_tr_amin"),
        F.max(amount).alias("amount_tr_amax"),
        money_avg(amount).alias("amount_tr_mean"),
        money_sum(amount).alias("amount_tr_sum"),
        F.count_if(rows).alias("transaction_time_tr_count"),
        F.count_if(rows & (F.col("is_offer") == 1)).alias("is_offer_tr_sum"),
    ]


def receipt_aggs(rows: Column | None = None) -> list[Column]:
    """Offers received by kind, and the range of their difficulty."""
    rows = F.lit(True) if rows is None else rows
    difficulty = _only(rows, F.col("difficulty"))
    return [
        F.count_if(rows).alias("received_time_rece_count"),
        F.count_if(rows & (F.col("offer_type") == "bogo")).alias("bogo_rece_sum"),
        F.count_if(rows & (F.col("offer_type") == "discount")).alias("discount_rece_sum"),
        F.count_if(rows & (F.col("offer_type") == "informational")).alias("informational_rece_sum"),
        F.coalesce(F.sum(_only(rows, F.col("social"))), F.lit(0)).cast("bigint").alias("social_rece_sum"),
        F.min(difficulty).alias("difficulty_rece_amin"),
        F.max(difficulty).alias("difficulty_rece_amax"),
        F.avg(difficulty).alias("difficulty_rece_mean"),
    ]


def response_aggs(rows: Column | None = None) -> list[Column]:
    """Responses by kind, their difficulty range and the spend they were credited.

    Every column is NULL for a customer with no responded row, so that
    "never responded" stays distinct from "responded zero times to BOGO".
    """
    rows = F.lit(True) if rows is None else rows
    resp = rows & (F.col("is_response") == 1)
    any_resp = F.count_if(resp) > 0
    difficulty = _only(resp, F.col("difficulty"))
    amount = _only(resp, F.col("amount"))
    exprs = {
        "bogo_offer_sum": F.count_if(resp & (F.col("offer_type") == "bogo")),
        "discount_offer_sum": F.count_if(resp & (F.col("offer_type") == "discount")),
        "informational_offer_sum": F.count_if(resp & (F.col("offer_type") == "informational")),
        "social_offer_sum": F.coalesce(F.sum(_only(resp, F.col("social"))), F.lit(0)).cast("bigint"),
        "difficulty_offer_amin": F.min(difficulty),
        "difficulty_offer_amax": F.max(difficulty),
        "difficulty_offer_mean": F.avg(difficulty),
        "amount_offer_amin": F.min(amount),
        "amount_offer_amax": F.max(amount),
        "amount_offer_mean": money_avg(amount),
        "amount_offer_sum": money_sum(amount),
    }
    return [F.when(any_resp, e).alias(name) for name, e in exprs.items()]


def purchase_stats(attribution: DataFrame) -> DataFrame:
    """Per purchasing customer: spend statistics, purchases and how many were credited."""
    return attribution.groupBy("cid").agg(*purchase_aggs())


def receipt_stats(flagged: DataFrame) -> DataFrame:
    """Per customer with receipts: offers received by kind and difficulty range."""
    return flagged.groupBy("cid").agg(*receipt_aggs())


def response_stats(flagged: DataFrame) -> DataFrame:
    """Per responding customer: responses by kind, difficulty range, credited spend."""
    return (
        flagged.where(F.col("is_response") == 1)
        .groupBy("cid")
        .agg(*response_aggs())
    )


def customer_stats(attribution: DataFrame, flagged: DataFrame) -> DataFrame:
    """All 25 statistics per customer of the credited purchases, in one aggregation.

    Purchases and receipts are stacked with a ``_purchase`` marker and grouped
    once by customer; customers with receipts but no purchase row are dropped,
    as purchases anchor the table.
    """
    purchases = attribution.select(
        "cid", "amount", "is_offer",
        F.lit(None).cast("string").alias("offer_type"), F.lit(None).cast("bigint").alias("difficulty"),
        F.lit(None).cast("int").alias("social"), F.lit(None).cast("int").alias("is_response"),
        F.lit(True).alias("_purchase"),
    )
    receipts = flagged.select(
        "cid", "amount", F.lit(None).cast("int").alias("is_offer"), "offer_type", "difficulty", "social",
        "is_response", F.lit(False).alias("_purchase"),
    )
    return stats_of_outcomes(purchases.unionByName(receipts))


def stats_of_outcomes(outcomes: DataFrame) -> DataFrame:
    """``customer_stats`` of the stacked rows, in which ``_purchase`` marks the purchases."""
    is_purchase = F.col("_purchase")
    stats = outcomes.groupBy("cid").agg(
        *purchase_aggs(is_purchase), *receipt_aggs(~is_purchase), *response_aggs(~is_purchase)
    )
    return stats.where(F.col("transaction_time_tr_count") > 0).select(*CUSTOMER_STATS)


def customer_features(stats: DataFrame, customers: DataFrame) -> DataFrame:
    """Statistics of customers with a clean profile, their demographics and the
    seven preference ratios."""
    joined = stats.join(customers.select("cid", *PROFILE_FEATURES), "cid", "inner")
    return joined.withColumns(preference_ratio_columns()).select(*CUSTOMER_FEATURES)
