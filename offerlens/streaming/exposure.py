"""Streaming daily spend by offer-type exposure, with a lateness bound.

A purchase is *exposed* to an offer type when the customer received an offer
of that type whose validity window holds the purchase.  Every micro-batch
stores its receipts and purchases, and matches them with each other and with
the earlier rows that their windows can reach.  Rows later than the bound are
dropped: those whose event time (test start + ``time`` hours) lies more than
``lateness`` before the latest receipt or purchase of earlier batches,
whichever is older.  Matches are stored once per batch number, so a replay
changes nothing.  Daily spend is summed from there, so open days are included;
a purchase exposed to several receipts of one type counts once for that type.

Receipts are matched with the distinct hours in which their customer bought
something, and purchases then take the types of their hour.  So an account
with very many receipts and purchases costs its hours, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.money import money_sum
from offerlens.operators import events as ev
from offerlens.operators.intervals import event_time_col, pairs_in_window
from offerlens.sources.storage import read_batches, require_own_checkpoint, write_batch_once

# The experiment's clock starts at this UTC instant; event ``time`` counts hours from it.
TEST_START_UTC = "2025-09-01 00:00:00"
DEFAULT_LATENESS = "2 days"
ROWS = "cid string, time bigint, offer string, amount double, logged_at timestamp, event string"
EXPOSED = "cid string, time bigint, amount double, logged_at timestamp, offer_type string"


def event_timestamp(hours: F.Column, start_utc: str = TEST_START_UTC) -> F.Column:
    start = F.to_timestamp(F.lit(start_utc + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return F.timestamp_seconds(F.unix_timestamp(start) + hours * 3600)


def exposed_purchases(purchases: DataFrame, receipts: DataFrame, offers: DataFrame) -> DataFrame:
    """Purchases with each type of offer whose window holds them, once per type."""
    windows = receipts.select("cid", "time", "offer").distinct() \
        .join(offers.select(F.col("offerid").alias("offer"), "offer_type", "duration_hour"), "offer") \
        .select("cid", "offer_type", F.col("time").alias("_start"), (F.col("time") + F.col("duration_hour")).alias("_end"))
    hours = purchases.select("cid", "time").distinct()
    types = pairs_in_window(windows, hours, [("cid", "cid")], "_start", "_end", "time") \
        .select("cid", event_time_col().alias("time"), "offer_type").distinct()
    return purchases.join(types, ["cid", "time"]).select("cid", "time", "amount", "logged_at", "offer_type")


def on_time(rows: DataFrame, before: DataFrame, lateness: str) -> DataFrame:
    """The rows that are not later than the bound, given the rows of earlier batches."""
    latest = {r["event"]: r["latest"] for r in before.groupBy("event").agg(F.max("time").alias("latest")).collect()}
    if len(latest) < 2:
        return rows
    bound = event_timestamp(F.lit(min(latest.values()))) - F.expr(f"INTERVAL {lateness}")
    return rows.where(event_timestamp(F.col("time")) >= bound)


def merge_exposed(batch: DataFrame, offers: DataFrame, out_dir: str, batch_id: int, lateness: str = DEFAULT_LATENESS) -> None:
    """Stores a batch's receipts and purchases, and the exposed purchases that they add."""
    spark, rows_dir = batch.sparkSession, f"{out_dir.rstrip('/')}/_rows"
    before = read_batches(spark, rows_dir, ROWS, upto=batch_id - 1)
    rows = batch.where(F.col("event").isin(ev.RECEIVED, ev.TRANSACTION)).select("cid", "time", "offer", "amount", "logged_at", "event")
    write_batch_once(spark, on_time(rows, before, lateness), rows_dir, batch_id, partition_by=["event"])
    new = read_batches(spark, rows_dir, ROWS, after=batch_id - 1, upto=batch_id)
    span = new.agg(F.min("time"), F.max("time")).first()
    longest = offers.agg(F.max("duration_hour")).first()[0] or 0
    if span[0] is None:
        return
    near = before.where(F.col("time").between(span[0] - longest, span[1] + longest))
    of = lambda table, event: ev.events_of(table, event).drop("batch_id")
    # New purchases meet all receipts; earlier purchases only the new ones.
    added = exposed_purchases(of(new, ev.TRANSACTION), of(near, ev.RECEIVED).unionByName(of(new, ev.RECEIVED)), offers)
    if batch_id > 0:
        added = added.unionByName(exposed_purchases(of(near, ev.TRANSACTION), of(new, ev.RECEIVED), offers))
    write_batch_once(spark, added, out_dir, batch_id)


def start_exposed_spend(parsed_stream: DataFrame, offers: DataFrame, out_dir: str, checkpoint_dir: str,
                        lateness: str = DEFAULT_LATENESS, available_now: bool = True,
                        processing_time: str | None = None):
    require_own_checkpoint(offers.sparkSession, out_dir, checkpoint_dir)
    writer = parsed_stream.writeStream.foreachBatch(lambda batch, batch_id: merge_exposed(batch, offers, out_dir, batch_id, lateness)) \
        .option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_exposed_spend(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day and offer type the purchases and spend stored so far, days that may still grow included."""
    exposed = read_batches(spark, out_dir, EXPOSED).drop("batch_id").distinct()
    return exposed.groupBy(F.to_date(event_timestamp(F.col("time"))).alias("day"), "offer_type").agg(
        F.count(F.lit(1)).alias("purchases"), money_sum(F.col("amount")).alias("spend"))
