"""Continuous ingest of the event log.

Two streaming queries read the same source: one appends parsed rows to a
parquet sink partitioned by event type, the other appends rejected rows with
their reason to a quarantine sink.  Parquet file sinks are exactly-once: each
query's checkpoint records which source files were consumed and the sink's
metadata log records which output files were committed, so a query stopped at
any point and restarted with the same checkpoint neither loses nor repeats
rows.  No watermark is set: a late row is ingested whatever its delay.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import events as ev

IngestQueries = namedtuple("IngestQueries", ["events", "quarantine"])


def parsed_stream(raw_stream: DataFrame) -> DataFrame:
    return ev.parse_event_log(raw_stream)


def start_ingest(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> IngestQueries:
    """Starts the two ingest queries; returns their handles."""
    def trigger(writer):
        if processing_time:
            return writer.trigger(processingTime=processing_time)
        return writer.trigger(availableNow=True) if available_now else writer

    parsed = ev.parse_event_log(raw_stream)
    events_q = trigger(
        parsed.writeStream.format("parquet").partitionBy("event")
        .option("path", f"{out_dir}/events").option("checkpointLocation", f"{checkpoint_dir}/events")
        .outputMode("append")
    ).start()
    bad = ev.quarantine_events(raw_stream)
    quarantine_q = trigger(
        bad.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    ).start()
    return IngestQueries(events_q, quarantine_q)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the ingest committed so far, in the parsed-log columns."""
    return spark.read.parquet(f"{out_dir}/events").select(*ev.PARSED_COLUMNS)


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select(*ev.RAW_COLUMNS, "reason")


def ingested_event_types(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts per event type partition of the ingest sink."""
    return read_ingested(spark, out_dir).groupBy("event").agg(F.count(F.lit(1)).alias("rows"))
