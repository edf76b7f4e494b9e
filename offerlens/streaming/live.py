"""Running aggregates of the event log, merged into change-log tables.

Hourly counts and the daily funnel are streaming aggregations whose running totals live in Spark's
state store (checkpointed, so a restart resumes them without double
counting).  In update mode every micro-batch emits the new totals of the keys
it touched; ``foreachBatch`` stores them once per batch number in a change
log, and the current table is the newest row of each key.  Customer totals are
merged batch by batch, as redelivered rows must be told from new ones.  No
watermark limits any of these tables: a late row counts whatever its delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.money import money_sum
from offerlens.operators import events as ev
from offerlens.sources.storage import compact_changes, read_batches, read_changes, require_own_checkpoint, write_batch_once

HOURS_PER_DAY = 24
# Stored purchases, by the day they were logged.
PURCHASE_ROWS = "cid string, time bigint, amount double, a bigint, b bigint, day string"

# Stored schema and key of each live table's change log.
LIVE_TABLES = {
    "hourly_event_counts": ("time bigint, event string, events bigint, amount_sum double", ["time", "event"]),
    "customer_spend": ("cid string, purchases bigint, spend double, first_time bigint, last_time bigint", ["cid"]),
    "offer_funnel_by_day": ("offer string, day bigint, received bigint, viewed bigint, completed bigint",
                            ["offer", "day"]),
}


def _store(batch: DataFrame, changes_dir: str, batch_id: int) -> None:
    write_batch_once(batch.sparkSession, batch, changes_dir, batch_id)


def _start(rows: DataFrame, changes_dir: str, checkpoint_dir: str, available_now: bool,
           processing_time: str | None, merge=_store, mode: str = "update"):
    require_own_checkpoint(rows.sparkSession, changes_dir, checkpoint_dir)
    writer = rows.writeStream.outputMode(mode).foreachBatch(lambda batch, batch_id: merge(batch, changes_dir, batch_id)) \
        .option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_event_counts(parsed_stream: DataFrame) -> DataFrame:
    """Running events and amount per (hour, event type)."""
    return parsed_stream.groupBy("time", "event").agg(
        F.count(F.lit(1)).alias("events"), money_sum(F.col("amount")).alias("amount_sum"))


def start_hourly_event_counts(parsed_stream, changes_dir, checkpoint_dir, available_now=True, processing_time=None):
    return _start(hourly_event_counts(parsed_stream), changes_dir, checkpoint_dir, available_now, processing_time)


def read_hourly_event_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    schema, keys = LIVE_TABLES["hourly_event_counts"]
    return read_changes(spark, changes_dir, schema, keys).select(
        "time", "event", "events", "amount_sum")


def logged_purchases(raw: DataFrame) -> DataFrame:
    """The distinct purchase rows of a raw log: cid, time, amount, ``day`` logged, and two numbers ``a`` and ``b`` that stand for the whole row."""
    whole = [F.xxhash64(F.lit(seed), *ev.RAW_COLUMNS, F.isnull("logged_at")).alias(name) for seed, name in enumerate("ab")]
    day = F.coalesce(F.to_date("logged_at").cast("string"), F.lit("unknown")).alias("day")
    kept = ev.with_parsed_payload(raw).where(F.col("reason").isNull() & (F.col("event") == ev.TRANSACTION))
    return kept.select(F.col("person").alias("cid"), "time", "amount", *whole, day).dropDuplicates(["day", "a", "b"])


def merge_purchases(batch: DataFrame, changes_dir: str, batch_id: int) -> None:
    """Adds a batch's purchases to the customers' totals.

    A redelivered row has the same ``logged_at``, so it can only repeat a row of
    its own logged day.  Purchases are stored by that day, and only the days in
    the batch are looked up, however late they come.  Both tables are stored
    once per batch and read up to the one before, so a replay changes nothing.
    """
    spark, rows_dir = batch.sparkSession, f"{changes_dir.rstrip('/')}/_purchases"
    purchases = logged_purchases(batch)
    days = [r["day"] for r in purchases.select("day").distinct().collect()]
    known = read_batches(spark, rows_dir, PURCHASE_ROWS, upto=batch_id - 1).where(F.col("day").isin(days))
    write_batch_once(spark, purchases.join(known, ["day", "a", "b"], "left_anti").select("cid", "time", "amount", "a", "b", "day"),
                     rows_dir, batch_id, partition_by=["day"])
    added = read_batches(spark, rows_dir, PURCHASE_ROWS, after=batch_id - 1, upto=batch_id)
    schema, keys = LIVE_TABLES["customer_spend"]
    before = read_changes(spark, changes_dir, schema, keys, upto=batch_id - 1).join(added.select("cid").distinct(), "cid", "left_semi")
    one = added.select("cid", F.lit(1).cast("long").alias("purchases"), F.col("amount").alias("spend"),
                       F.col("time").alias("first_time"), F.col("time").alias("last_time"))
    totals = before.unionByName(one).groupBy("cid").agg(
        F.sum("purchases").alias("purchases"), money_sum(F.col("spend")).alias("spend"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    write_batch_once(spark, totals, changes_dir, batch_id)


def start_customer_spend(raw_stream, changes_dir, checkpoint_dir, available_now=True, processing_time=None):
    """Keeps purchases, spend and first and last purchase hour per customer; redelivered raw rows count once."""
    return _start(raw_stream, changes_dir, checkpoint_dir, available_now, processing_time, merge_purchases, "append")


def read_customer_spend(spark: SparkSession, changes_dir: str) -> DataFrame:
    schema, keys = LIVE_TABLES["customer_spend"]
    return read_changes(spark, changes_dir, schema, keys).select(
        "cid", "purchases", "spend", "first_time", "last_time")


def offer_funnel_by_day(parsed_stream: DataFrame) -> DataFrame:
    """Running receipts, views and completions per (offer, event day)."""
    offer_events = parsed_stream.where(F.col("event").isin(ev.RECEIVED, ev.VIEWED, ev.COMPLETED))
    return offer_events.groupBy("offer", F.floor(F.col("time") / HOURS_PER_DAY).cast("bigint").alias("day")).agg(
        F.count_if(F.col("event") == ev.RECEIVED).alias("received"),
        F.count_if(F.col("event") == ev.VIEWED).alias("viewed"),
        F.count_if(F.col("event") == ev.COMPLETED).alias("completed"),
    )


def start_offer_funnel_by_day(parsed_stream, changes_dir, checkpoint_dir, available_now=True,
                              processing_time=None):
    return _start(offer_funnel_by_day(parsed_stream), changes_dir, checkpoint_dir, available_now, processing_time)


def read_offer_funnel_by_day(spark: SparkSession, changes_dir: str) -> DataFrame:
    schema, keys = LIVE_TABLES["offer_funnel_by_day"]
    return read_changes(spark, changes_dir, schema, keys).select(
        "offer", "day", "received", "viewed", "completed")


def compact_live(spark: SparkSession, changes_dir: str, table: str) -> int | None:
    """Snapshots a live table's current rows (see ``compact_changes``); run between streaming runs."""
    schema, keys = LIVE_TABLES[table]
    return compact_changes(spark, changes_dir, schema, keys)
