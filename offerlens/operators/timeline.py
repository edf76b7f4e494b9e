"""The attribution in one pass over each customer's timeline.

All rules of the attribution compare events of one customer, so the log is
shuffled once, by customer, and everything else happens where the rows then
are.  Looking back from the end of the timeline, the running minimum over the
times seen so far is the *next* view, completion or purchase after an event,
which is what each rule asks for.

An account that many people share may hold a large part of the log.  Its rows
are counted per distinct event before they meet in one partition, and of its
purchases only the largest of each hour gets there, as no other can be credited
to an offer.  The length of the test bounds how many rows that leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.attribution import CLAIM_COLUMNS, INCENTIVE_TYPES, INFORMATIONAL, PURCHASE_KEY, RECEIPT_COLUMNS
from offerlens.operators.events import COMPLETED, RECEIVED, TRANSACTION, VIEWED

#: Rows that one partition of ``by_customer`` holds on average, at most; this bounds a task's memory however long the log is.
ROWS_PER_PARTITION = 400_000
#: A customer with more than this part of the rows counts as busy.
BUSY_PART = 0.001


def busy_customers(rows: DataFrame) -> Column:
    """Whether the customer has more than ``BUSY_PART`` of the rows; true for some others too, which does no harm."""
    return F.col("cid").isin(rows.stat.freqItems(["cid"], BUSY_PART).first()[0] or [])


def by_customer(rows: DataFrame, per_partition: int | None = None, merge: dict[str, Callable[[str], Column]] | None = None,
                busy: Column | None = None) -> DataFrame:
    """The distinct rows with their number of ``copies``, each customer's in one partition.

    A column in ``merge`` does not tell rows apart; its function, such as
    ``F.max``, combines the values of equal rows.  Use it for amounts: a busy
    account has ever more distinct ones as the log grows.  ``copies`` that the
    rows already have add up.  ``busy`` is ``busy_customers``, if it is known.

    Give a smaller number of rows ``per_partition`` if each becomes several.
    Further groupings and windows that are partitioned by ``cid`` and more
    columns need no other shuffle.  ``rows`` is read several times, so pass
    columns of a stored table.
    """
    merge, n = merge or {}, rows.count()
    keys = [c for c in rows.columns if c not in merge and c != "copies"]
    combined = lambda some: some.groupBy(*keys).agg(*(f(c).alias(c) for c, f in merge.items()), F.sum("copies").alias("copies"))
    busy = busy_customers(rows) if busy is None else busy
    counted = rows if "copies" in rows.columns else rows.withColumn("copies", F.lit(1).cast("long"))
    together = counted.where(~busy).unionByName(combined(counted.where(busy)))
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // (per_partition or ROWS_PER_PARTITION)))
    return combined(together.repartition(parts, "cid"))


def _is(event: str) -> Column:
    return F.col("event") == event


def cohort_rows(parsed: DataFrame, event: str, other: str) -> DataFrame:
    """Distinct ``cid``, ``time`` and ``offer`` of one kind of event with their ``copies``, of customers who also have the other kind."""
    own = lambda c: F.when(_is(event), F.col(c)).alias(c)
    rows = by_customer(parsed.where(F.col("event").isin(event, other)).select("cid", "event", own("time"), own("offer")))
    return rows.withColumn("_other", F.max(_is(other)).over(Window.partitionBy("cid"))).where(_is(event) & F.col("_other")).select("cid", "time", "offer", "copies")


def catalog_values(offers: DataFrame, column: str) -> list:
    """The distinct values of a catalog column; a rule that depends on one of them gets a window for each."""
    return sorted(r[0] for r in offers.where(F.col(column).isNotNull()).select(column).distinct().collect())


def for_value(column: str, results: Sequence[tuple[object, Column]]) -> Column:
    """The result listed for the column's value; NULL for other values."""
    return F.coalesce(*(F.when(F.col(column) == F.lit(value), result) for value, result in results)) if results else F.lit(None)


def smaller_purchases(parsed: DataFrame, busy: Column) -> DataFrame:
    """The ``busy`` recipients' distinct purchases below the largest of their hour, which ``matched_timeline`` leaves out.

    No offer is credited with them.  They are spread by customer and hour.
    """
    rows = parsed.where(busy)
    recipients = rows.where(_is(RECEIVED)).select("cid").distinct()  # At most some thousand, as each has its part of the log.
    largest = F.max("amount").over(Window.partitionBy("cid", "time"))
    below = rows.where(_is(TRANSACTION)).select("cid", F.col("time").alias("transaction_time"), "amount", largest.alias("_largest"))
    return below.where(F.col("amount") < F.col("_largest")).select(*PURCHASE_KEY).distinct().join(F.broadcast(recipients), "cid", "left_semi")


def matched_timeline(parsed: DataFrame, offers: DataFrame, busy: Column | None = None) -> DataFrame:
    """The cohort's distinct receipts and purchases, matched with each other; see ``matched_events``.

    Of ``busy`` customers it has only the largest purchase of each hour.
    """
    amount = F.when(_is(TRANSACTION), F.col("amount"))
    rows = by_customer(parsed.select("cid", "event", "time", F.when(~_is(TRANSACTION), F.col("offer")).alias("offer"), amount.alias("amount"),
                                     (amount if busy is None else F.when(~busy, amount)).alias("_purchase")), merge={"amount": F.max}, busy=busy)
    return matched_events(rows.drop("_purchase"), offers)


def matched_events(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """The cohort's receipts and purchases among the rows of ``by_customer``, matched with each other.

    ``rows`` are distinct events: ``cid``, ``event``, ``time``, ``offer`` (not of
    purchases), ``amount`` (of purchases) and ``copies``.  Of an hour's purchases
    only the largest is needed.

    A receipt (``event`` is RECEIVED) has its earliest valid view, the purchase
    it converted on and whether it won that purchase; a purchase has the receipt
    that it is credited to.  Both have ``cid``, ``event``, ``copies``,
    ``received_time``, ``received_offer``, ``viewed_time``, ``transaction_time``,
    ``amount`` and ``is_response``.
    """
    customer = Window.partitionBy("cid")
    onwards = customer.orderBy(F.desc("time"))
    offer_onwards = Window.partitionBy("cid", "offer").orderBy(F.desc("time"))

    # The smallest struct is the earliest hour with a purchase that is large enough, and that hour's largest purchase.
    purchase = F.struct(F.col("time").alias("at"), (-F.col("amount")).alias("neg_amount"))
    needed = catalog_values(offers.where(F.col("offer_type") == INFORMATIONAL), "difficulty")
    next_purchases = {f"_reaching_{i}": F.min(F.when(F.col("amount") >= F.lit(d), purchase)).over(onwards) for i, d in enumerate(needed)}
    seen = rows.withColumns(next_purchases | {
        "_next": F.min(F.when(_is(TRANSACTION), purchase)).over(onwards),
        "_buys": F.max(_is(TRANSACTION)).over(customer), "_receives": F.max(_is(RECEIVED)).over(customer),
    })
    terms = offers.select("offerid", "offer_type", "difficulty", "duration_hour", "reward")
    known = seen.join(terms, F.col("offer") == F.col("offerid"), "left")

    # A completion counts with a purchase in its hour that alone reaches the difficulty.
    priced = _is(COMPLETED) & (F.col("_next.at") == F.col("time")) & (-F.col("_next.neg_amount") >= F.col("difficulty"))
    completed = known.withColumn("_completed", F.min(F.when(priced, F.col("_next"))).over(offer_onwards))
    informational = for_value("difficulty", [(d, F.col(f"_reaching_{i}")) for i, d in enumerate(needed)])
    converted = F.when(F.col("offer_type") == INFORMATIONAL, informational).when(F.col("offer_type").isin(*INCENTIVE_TYPES), F.col("_completed"))
    view = F.struct(F.col("time").alias("at"), converted.alias("purchase"))
    viewed = completed.withColumn("_view", F.min(F.when(_is(VIEWED), view)).over(offer_onwards))

    end = F.col("time") + F.col("duration_hour")
    in_time = F.col("_view.at") <= end
    bought = in_time & (F.col("_view.purchase.at") <= end)
    own = lambda value, other: F.when(_is(RECEIVED), value).otherwise(other)
    cohort = viewed.where((_is(RECEIVED) & F.col("_buys")) | (_is(TRANSACTION) & F.col("_receives"))).select(
        "cid", "event", "copies", "time", "offer", "reward", F.when(_is(RECEIVED) & in_time, F.col("_view.at")).alias("viewed_time"),
        own(F.when(bought, F.col("_view.purchase.at")), F.col("time")).alias("transaction_time"),
        own(F.when(bought, -F.col("_view.purchase.neg_amount")), F.col("amount")).alias("amount"))

    # The highest reward wins, then the earliest receipt, then the smallest offer id.
    claim = F.struct((-F.col("reward")).alias("neg_reward"), F.col("time").alias("received_time"), F.col("offer").alias("received_offer"), "viewed_time")
    claims = F.when(_is(RECEIVED) & F.col("transaction_time").isNotNull(), claim)
    credited = cohort.withColumn("_winner", F.min(claims).over(Window.partitionBy(*PURCHASE_KEY)))
    won = (F.col("_winner.received_time") == F.col("time")) & (F.col("_winner.received_offer") == F.col("offer"))
    return credited.select(
        "cid", "event", "copies", own(F.col("time"), F.col("_winner.received_time")).alias("received_time"),
        own(F.col("offer"), F.col("_winner.received_offer")).alias("received_offer"),
        own(F.col("viewed_time"), F.col("_winner.viewed_time")).alias("viewed_time"), "transaction_time", "amount",
        F.when(own(won, F.col("_winner").isNotNull()), F.lit(1)).otherwise(F.lit(0)).alias("is_response"))


def each_copy(timeline: DataFrame) -> DataFrame:
    """The rows with every copy of a receipt as a row of its own."""
    n = F.when(_is(RECEIVED), F.col("copies")).otherwise(F.lit(1).cast("long"))
    return timeline.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), n))).drop("_copy", "copies")


def flagged_receipts(timeline: DataFrame, offers: DataFrame) -> DataFrame:
    """Every receipt, copies included, with its response if it has one."""
    rows = each_copy(timeline.where(_is(RECEIVED))).join(offers, F.col("received_offer") == F.col("offerid"), "left")
    result = [F.when(F.col("is_response") == 1, F.col(c)).alias(c) for c in ("viewed_time", "transaction_time", "amount")]
    return rows.select(*RECEIPT_COLUMNS, *result, "is_response")


def attribution_tables(timeline: DataFrame, smaller: DataFrame, offers: DataFrame) -> dict[str, DataFrame]:
    """The views, conversions, credited purchases and flagged receipts of a stored ``matched_timeline`` and its ``smaller_purchases``."""
    rows = timeline.join(offers, F.col("received_offer") == F.col("offerid"), "left")
    receipts = rows.where(_is(RECEIVED))
    purchases = rows.where(_is(TRANSACTION)).select(*PURCHASE_KEY, *CLAIM_COLUMNS, F.col("is_response").alias("is_offer"))
    result = ["viewed_time", "transaction_time", "amount"]
    return {
        "first_valid_views": receipts.where(F.col("viewed_time").isNotNull()).select(*RECEIPT_COLUMNS, "viewed_time"),
        "offer_conversions": receipts.where(F.col("transaction_time").isNotNull()).select(*RECEIPT_COLUMNS, *result),
        "purchase_attribution": purchases.unionByName(smaller.withColumn("is_offer", F.lit(0)), allowMissingColumns=True),
        "attribute_responses": flagged_receipts(timeline, offers),
    }
