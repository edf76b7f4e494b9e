"""From the raw log to the four typed event tables.

The raw log is parsed once: payload into offer and amount, and a rejection
reason for rows the attribution cannot use.  Kept rows form the parsed log;
rejected rows go to quarantine with the first reason that applies.  The two
outputs split the input exactly.

The four event tables are then cut from the parsed log, each restricted to the
*cohort*: receipts of customers who bought something, and purchases of
customers who received an offer.  Cohort membership is a property of the
customer, so it is computed as a set of customer ids (a distinct aggregate,
combined map-side) and applied with semi-joins.  A single shared account that
holds a large share of the log is one key of those joins; adaptive execution
splits its partition instead of sending it to one task.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.payload import amount_from_payload, offer_from_payload, payload_map
from offerlens.operators.catalog import OFFER_ATTRIBUTES

# The event names the attribution understands, compared exactly.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
EVENT_TYPES = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)

# Quarantine reasons, in the order they are tested.
REJECT_REASONS = ("null_person", "null_time", "unknown_event", "no_amount")

PARSED_COLUMNS = ["cid", "event", "time", "offer", "amount", "logged_at"]
RAW_COLUMNS = ["person", "event", "time", "value", "logged_at"]


def with_parsed_payload(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``offer``, ``amount`` and ``reason`` (NULL for kept rows).

    The payload comes out of an explode of one element, below which Spark moves
    no filter on ``reason``; it would parse each payload again for that filter.
    """
    rows = raw.select(*RAW_COLUMNS, F.explode(F.array(payload_map(F.col("value")))).alias("_payload"))
    m = F.col("_payload")
    offer = offer_from_payload(m)
    amount = amount_from_payload(m)
    reason = (
        F.when(F.col("person").isNull(), F.lit("null_person"))
        .when(F.col("time").isNull(), F.lit("null_time"))
        .when(~F.col("event").isin(*EVENT_TYPES) | F.col("event").isNull(), F.lit("unknown_event"))
        .when((F.col("event") == TRANSACTION) & amount.isNull(), F.lit("no_amount"))
    )
    return rows.select(*RAW_COLUMNS, offer.alias("offer"), amount.alias("amount"), reason.alias("reason"))


def parse_event_log(raw: DataFrame) -> DataFrame:
    """The parsed log: cid, event, time, offer, amount, logged_at; copies kept."""
    return (
        with_parsed_payload(raw)
        .where(F.col("reason").isNull())
        .select(F.col("person").alias("cid"), "event", "time", "offer", "amount", "logged_at")
    )


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw rows the parsed log rejects, unchanged, with the first reason that applies."""
    return with_parsed_payload(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def events_of(parsed: DataFrame, event: str) -> DataFrame:
    return parsed.where(F.col("event") == event)


def customers_with(parsed: DataFrame, event: str) -> DataFrame:
    """Distinct customer ids having at least one ``event`` row."""
    return events_of(parsed, event).select("cid").distinct()


def received_offers(parsed: DataFrame, offers: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """Receipts of customers who also purchased, with the catalog attributes.

    Unknown or missing offers keep NULL attributes; copies stay copies.
    ``buyers`` are the customers with a purchase, if they are already stored.
    """
    receipts = events_of(parsed, RECEIVED).select(
        "cid", F.col("time").alias("received_time"), F.col("offer").alias("received_offer")
    )
    buyers = customers_with(parsed, TRANSACTION) if buyers is None else buyers
    in_cohort = receipts.join(buyers, "cid", "left_semi")
    return enrich_receipts(in_cohort, offers)


def enrich_receipts(receipts: DataFrame, offers: DataFrame) -> DataFrame:
    """Left join of receipts to the cleaned catalog on the offer id."""
    joined = receipts.join(offers, receipts["received_offer"] == offers["offerid"], "left")
    return joined.select("cid", "received_time", "received_offer", *OFFER_ATTRIBUTES)


def viewed_offers(parsed: DataFrame) -> DataFrame:
    """Every view of the parsed log: cid, viewed_time, viewed_offer."""
    return events_of(parsed, VIEWED).select(
        "cid", F.col("time").alias("viewed_time"), F.col("offer").alias("viewed_offer")
    )


def all_transactions(parsed: DataFrame) -> DataFrame:
    """Every purchase of the parsed log: cid, transaction_time, amount."""
    return events_of(parsed, TRANSACTION).select(
        "cid", F.col("time").alias("transaction_time"), "amount"
    )


def cohort_transactions(parsed: DataFrame, recipients: DataFrame | None = None) -> DataFrame:
    """Purchases of customers who received at least one offer; amounts exact.

    ``recipients`` are the customers with a receipt.  Pass a stored table of
    them where one account may hold much of the log: adaptive execution splits
    a dominant key only if both sides of the join come straight from a
    shuffle, not if one is still being aggregated.
    """
    recipients = customers_with(parsed, RECEIVED) if recipients is None else recipients
    return all_transactions(parsed).join(recipients, "cid", "left_semi")


def completion_events(parsed: DataFrame) -> DataFrame:
    """Distinct (cid, completed_time, completed_offer) of the completions."""
    return (
        events_of(parsed, COMPLETED)
        .select("cid", F.col("time").alias("completed_time"), F.col("offer").alias("completed_offer"))
        .distinct()
    )


def priced_completions(parsed: DataFrame, completions: DataFrame | None = None) -> DataFrame:
    """Each distinct completion paired with every purchase of its customer and hour.

    A completion with no purchase in its hour keeps one row with NULL
    transaction_time and amount.  The pairs come from an inner join on
    (customer, hour): adaptive execution may split either side of an inner
    join, so the many purchases a busy account makes in one hour are spread
    over several tasks.  Completions without a purchase in their hour come from
    an anti-join against the distinct purchase hours, which are few per customer.
    ``completions`` are the distinct completions, if they are already stored;
    only then can a busy hour be split.
    """
    done = completion_events(parsed) if completions is None else completions
    tx = all_transactions(parsed)
    key = (done["cid"] == tx["cid"]) & (done["completed_time"] == tx["transaction_time"])
    paired = done.join(tx, key, "inner").select(done["cid"], "completed_offer", "transaction_time", "amount")
    hours = tx.select("cid", F.col("transaction_time").alias("_hour")).distinct()
    alone = done.join(
        hours, (done["cid"] == hours["cid"]) & (done["completed_time"] == hours["_hour"]), "left_anti"
    ).select("cid", "completed_offer", F.lit(None).cast("bigint").alias("transaction_time"),
             F.lit(None).cast("double").alias("amount"))
    return paired.unionByName(alone)


def hourly_best_purchase(transactions: DataFrame) -> DataFrame:
    """The largest purchase of each customer and hour: cid, transaction_time, amount.

    A purchase qualifies for an offer when its amount reaches the offer's
    difficulty, and among qualifying purchases of one hour the larger amount
    wins, so the largest purchase of the hour decides everything the
    attribution needs to know about that hour.  The result has at most one row
    per customer and hour, however many purchases the customer made.
    """
    return transactions.groupBy("cid", "transaction_time").agg(F.max("amount").alias("amount"))


SplitTables = namedtuple("SplitTables", ["received", "viewed", "transaction", "completed"])


def split_events(parsed: DataFrame, offers: DataFrame) -> SplitTables:
    """The four typed event tables of the attribution, over the common cohort."""
    return SplitTables(
        received=received_offers(parsed, offers),
        viewed=viewed_offers(parsed),
        transaction=cohort_transactions(parsed),
        completed=priced_completions(parsed),
    )


def stack_split_tables(tables: SplitTables) -> DataFrame:
    """The four tables tagged by ``kind`` and stacked as (kind, cid, time, offer, amount)."""
    double_null = F.lit(None).cast("double")
    string_null = F.lit(None).cast("string")
    return (
        tables.received.select(F.lit("received").alias("kind"), "cid", F.col("received_time").alias("time"),
                               F.col("received_offer").alias("offer"), double_null.alias("amount"))
        .unionByName(tables.viewed.select(F.lit("viewed").alias("kind"), "cid", F.col("viewed_time").alias("time"),
                                          F.col("viewed_offer").alias("offer"), double_null.alias("amount")))
        .unionByName(tables.transaction.select(F.lit("transaction").alias("kind"), "cid",
                                               F.col("transaction_time").alias("time"), string_null.alias("offer"),
                                               "amount"))
        .unionByName(tables.completed.select(F.lit("completed").alias("kind"), "cid",
                                             F.col("transaction_time").alias("time"),
                                             F.col("completed_offer").alias("offer"), "amount"))
    )
