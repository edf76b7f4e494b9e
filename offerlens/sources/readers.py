"""Scans of the offer catalog, customer profiles and event log.

Each reader takes a path and a format.  Parquet is the production format; JSON
Lines is the format the raw exports come in (one object per line, the event
payload an embedded object).  With ``value`` declared as a string, Spark's JSON
reader keeps an embedded object as its JSON text, so both formats reach the
payload parser in the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.schemas import (
    CUSTOMER_PROFILE_SCHEMA,
    OFFER_CATALOG_SCHEMA,
    OFFER_EVENTS_SCHEMA,
)


def _read(spark: SparkSession, schema, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")


def read_offer_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw offer catalog: id, offer_type, difficulty, reward, duration, channels."""
    return _read(spark, OFFER_CATALOG_SCHEMA, path, fmt)


def read_customer_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw customer demographics: id, gender, age, income, became_member_on."""
    return _read(spark, CUSTOMER_PROFILE_SCHEMA, path, fmt)


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw event log: person, event, time, value (JSON text), logged_at."""
    return _read(spark, OFFER_EVENTS_SCHEMA, path, fmt)


def stream_event_log(spark: SparkSession, directory: str, file_glob: str = "*", fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a file stream over ``directory``.

    New files dropped into the directory are picked up as they arrive;
    ``file_glob`` restricts the stream to the log's files when the directory
    holds other tables too.
    """
    reader = spark.readStream.schema(OFFER_EVENTS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(directory)
    if fmt == "json":
        return reader.json(directory)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")
