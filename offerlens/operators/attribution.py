"""Attribution: which receipts were viewed, converted and credited.

The rule, per received offer: it was *viewed* when the customer viewed that
offer inside its validity window ``[received_time, received_time +
duration_hour]`` (bounds inclusive; the earliest such view counts).  A viewed
receipt *converts* on its first qualifying purchase -- inside the window, not
before the view, and alone reaching the offer's difficulty; BOGO and discount
offers also need a completion of that offer logged in the purchase's hour.
Several conversions may claim one purchase; the highest reward wins (then the
earliest receipt, then the smallest offer id), and the winners are the
*responses*.  A losing conversion does not move on to a later purchase.

Every step keys on the customer, so the whole job is a handful of shuffles on
customer-led keys.  The evidence tables are reduced to one row per customer
and hour before the interval joins, which bounds the join fan-out per receipt
by the window length rather than by the customer's activity.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.catalog import OFFER_ATTRIBUTES
from offerlens.operators.events import (
    all_transactions,
    cohort_transactions,
    completion_events,
    hourly_best_purchase,
    received_offers,
    viewed_offers,
)
from offerlens.operators.intervals import event_col, first_in_window

RECEIPT_KEY = ["cid", "received_offer", "received_time"]
PURCHASE_KEY = ["cid", "transaction_time", "amount"]
RECEIPT_COLUMNS = ["cid", "received_time", "received_offer", *OFFER_ATTRIBUTES]
INFORMATIONAL = "informational"
INCENTIVE_TYPES = ("bogo", "discount")


def window_end() -> F.Column:
    return F.col("received_time") + F.col("duration_hour")


def distinct_receipts(received: DataFrame) -> DataFrame:
    """Receipts of known offers, one row per (cid, received_offer, received_time)."""
    return received.where(F.col("duration_hour").isNotNull()).select(*RECEIPT_COLUMNS).distinct()


def first_valid_views(received: DataFrame, viewed: DataFrame) -> DataFrame:
    """Each distinct receipt with its earliest view of that offer inside the window.

    Views before the receipt are ignored; one view can serve several receipts.
    """
    # Receipt copies need no separate distinct: the match aggregates by all
    # receipt columns, which collapses them, and saves a shuffle.
    probes = received.where(F.col("duration_hour").isNotNull()).select(*RECEIPT_COLUMNS) \
        .withColumn("_end", window_end())
    views = viewed.select("cid", "viewed_offer", "viewed_time").distinct()
    matched = first_in_window(
        probes,
        views,
        keys=[("cid", "cid"), ("received_offer", "viewed_offer")],
        start="received_time",
        end="_end",
        event_time="viewed_time",
    )
    return matched.select(*RECEIPT_COLUMNS, "viewed_time")


def _first_purchase(viewed_receipts: DataFrame, evidence: DataFrame, keys) -> DataFrame:
    probes = viewed_receipts.withColumn("_end", window_end())
    matched = first_in_window(
        probes,
        evidence,
        keys=keys,
        start="viewed_time",
        end="_end",
        event_time="transaction_time",
        event_columns=["amount"],
        condition=event_col("amount") >= F.col("difficulty"),
    )
    return matched.select(*RECEIPT_COLUMNS, "viewed_time", "transaction_time", "amount")


def informational_funnel(views: DataFrame, hourly: DataFrame) -> DataFrame:
    """Viewed informational receipts with their first purchase of the customer
    (any purchase, no completion needed) inside the window and not before the view.

    ``hourly`` is ``hourly_best_purchase`` of all purchases; those of customers
    without a receipt match nothing.  The earliest hour with a purchase reaching
    the difficulty wins, with that hour's largest amount.
    """
    probes = views.where(F.col("offer_type") == INFORMATIONAL)
    return _first_purchase(probes, hourly, keys=[("cid", "cid")])


def completion_evidence(completions: DataFrame, best: DataFrame) -> DataFrame:
    """Completions priced by the largest purchase of their customer and hour.

    (cid, completed_offer, transaction_time, amount), one row per distinct
    completion that has a purchase in its hour.  This is what the incentive
    funnel needs from the priced completions, without pairing every completion
    with every purchase of the hour.  ``best`` is ``hourly_best_purchase`` of all purchases.
    """
    return completions.join(
        best,
        (completions["cid"] == best["cid"]) & (completions["completed_time"] == best["transaction_time"]),
        "inner",
    ).select(completions["cid"], "completed_offer", "transaction_time", "amount")


def incentive_funnel(views: DataFrame, evidence: DataFrame) -> DataFrame:
    """Viewed BOGO and discount receipts with their first completed purchase.

    ``evidence`` is ``completion_evidence``: a completion of the same offer in
    the hour of a purchase that alone reaches the difficulty.
    """
    probes = views.where(F.col("offer_type").isin(*INCENTIVE_TYPES))
    return _first_purchase(
        probes, evidence, keys=[("cid", "cid"), ("received_offer", "completed_offer")]
    )


def offer_conversions(incentive: DataFrame, informational: DataFrame) -> DataFrame:
    """Both funnels stacked; each receipt key appears at most once."""
    return incentive.unionByName(informational)


# Columns a winning claim carries onto its purchase.
CLAIM_COLUMNS = ["received_time", "received_offer", "viewed_time", *OFFER_ATTRIBUTES]
PURCHASE_ATTRIBUTION_COLUMNS = [*PURCHASE_KEY, *CLAIM_COLUMNS, "is_offer"]


def _claim_struct() -> F.Column:
    # Ordered so that the smallest struct is the winner: highest reward, then
    # earliest receipt, then smallest offer id.
    return F.struct(
        (-F.col("reward")).alias("_neg_reward"),
        *[F.col(c) for c in CLAIM_COLUMNS],
    )


def purchase_attribution(transactions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every distinct purchase (cid, transaction_time, amount), credited to at most one offer.

    Every claim names a purchase, so purchases and claims are stacked and
    grouped once: the group is the distinct purchase and its smallest claim the
    winner.  Copies are combined before the shuffle.
    """
    claims = conversions.select(*PURCHASE_KEY, _claim_struct().alias("claim"))
    unclaimed = transactions.select(*PURCHASE_KEY, F.lit(None).cast(claims.schema["claim"].dataType).alias("claim"))
    best = unclaimed.unionByName(claims).groupBy(*PURCHASE_KEY).agg(F.min("claim").alias("claim"))
    return best.select(
        *PURCHASE_KEY,
        *[F.col(f"claim.{c}").alias(c) for c in CLAIM_COLUMNS],
        F.when(F.col("claim").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_offer"),
    )


RESPONSE_COLUMNS = ["cid", "received_time", "received_offer", "viewed_time", "transaction_time", "amount", "is_response"]


def offer_responses(attribution: DataFrame) -> DataFrame:
    """Conversions that won their purchase."""
    return attribution.where(F.col("is_offer") == 1).select(
        "cid", "received_time", "received_offer", "viewed_time", "transaction_time", "amount",
        F.lit(1).alias("is_response"),
    )


RECEIVED_RESPONSE_COLUMNS = [*RECEIPT_COLUMNS, "viewed_time", "transaction_time", "amount", "is_response"]


def flag_receipts(received: DataFrame, responses: DataFrame) -> DataFrame:
    """Every receipt row, copies included, flagged with its response if it has one."""
    resp = responses.select(*RECEIPT_KEY, "viewed_time", "transaction_time", "amount",
                            F.col("is_response").alias("_hit"))
    joined = received.join(resp, RECEIPT_KEY, "left")
    return joined.select(
        *RECEIPT_COLUMNS, "viewed_time", "transaction_time", "amount",
        F.coalesce(F.col("_hit"), F.lit(0)).alias("is_response"),
    )


def contested_purchases(conversions: DataFrame, attribution: DataFrame) -> DataFrame:
    """Purchases claimed by two or more conversions: claim count, claims tied on
    the top reward, and the winner."""
    per_reward = conversions.groupBy(*PURCHASE_KEY, "reward").agg(F.count(F.lit(1)).alias("_n"))
    per_purchase = per_reward.groupBy(*PURCHASE_KEY).agg(
        F.sum("_n").alias("claims"),
        F.max_by("_n", "reward").alias("tied_on_reward"),
    ).where(F.col("claims") >= 2)
    winners = attribution.where(F.col("is_offer") == 1).select(
        *PURCHASE_KEY, F.col("received_offer").alias("winner_offer"),
        F.col("received_time").alias("winner_received_time"),
    )
    return per_purchase.join(winners, PURCHASE_KEY, "left").select(
        *PURCHASE_KEY, F.col("claims").cast("bigint").alias("claims"),
        F.col("tied_on_reward").cast("bigint").alias("tied_on_reward"), "winner_offer", "winner_received_time",
    )


AttributionTables = namedtuple(
    "AttributionTables",
    ["received_view", "received_view_comp", "transaction_response", "response", "received_response"],
)


def attribute_responses(parsed: DataFrame, offers: DataFrame) -> AttributionTables:
    """The whole attribution over the parsed log, as lazy DataFrames.

    Returns the viewed receipts, the conversions, the credited purchases, the
    responses and the flagged receipts.  ``run_attribution`` in
    ``offerlens.plans.jobs`` writes them step by step.
    """
    received = received_offers(parsed, offers)
    return attribute_from_tables(
        received, viewed_offers(parsed), cohort_transactions(parsed), completion_events(parsed),
        all_transactions(parsed),
    )


def attribute_from_tables(received, viewed, transactions, completions, purchases_all) -> AttributionTables:
    views = first_valid_views(received, viewed)
    hourly = hourly_best_purchase(purchases_all)
    conversions = offer_conversions(
        incentive_funnel(views, completion_evidence(completions, hourly)), informational_funnel(views, hourly)
    )
    attribution = purchase_attribution(transactions, conversions)
    responses = offer_responses(attribution)
    return AttributionTables(views, conversions, attribution, responses, flag_receipts(received, responses))


def unviewed_completions(received: DataFrame, views: DataFrame, evidence: DataFrame) -> DataFrame:
    """BOGO and discount receipts completed by a large-enough purchase inside
    the window without any valid view: rewards earned without the offer's influence.

    ``evidence`` is ``completion_evidence``.
    """
    receipts = (
        distinct_receipts(received)
        .where(F.col("offer_type").isin(*INCENTIVE_TYPES))
        .join(views.select(*RECEIPT_KEY), RECEIPT_KEY, "left_anti")
        .withColumn("_end", window_end())
    )
    matched = first_in_window(
        receipts,
        evidence,
        keys=[("cid", "cid"), ("received_offer", "completed_offer")],
        start="received_time",
        end="_end",
        event_time="transaction_time",
        event_columns=["amount"],
        condition=event_col("amount") >= F.col("difficulty"),
    )
    return matched.select(
        "cid", "received_offer", "received_time", "offer_type", "reward",
        F.col("transaction_time").alias("first_completion_time"),
    )
