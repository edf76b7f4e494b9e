"""Loading the three input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions import payload
from offerlens.operators import attribution as attribution_rules
from offerlens.operators import catalog, events, timeline
from offerlens.operators.attribution import AttributionTables
from offerlens.operators.catalog import load_offers
from offerlens.operators.customers import prepare_customers
from offerlens.operators.events import PARSED_COLUMNS, parse_event_log
from offerlens.plans import jobs
from offerlens.plans.jobs import ATTRIBUTION_TABLES, run_attribution
from offerlens.sources.readers import read_customer_profiles, read_event_log, read_offer_catalog
from offerlens.sources.staging import source_digest, staged_run, staged_table
from offerlens.sources.storage import _fs, job_session

OFFER_CATALOG = "offer_catalog"
CUSTOMER_PROFILE = "customer_profile"
OFFER_EVENTS = "offer_events"


def table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Path and format of a table: ``<table>.parquet``, or else ``<table>.json`` with one object per line; each a file or a folder."""
    path = f"{data_dir.rstrip('/')}/{table}"
    fs, json_path = _fs(spark, f"{path}.json")
    as_json = fs.exists(json_path) and not fs.exists(_fs(spark, f"{path}.parquet")[1])
    return (f"{path}.json", "json") if as_json else (f"{path}.parquet", "parquet")


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_offer_catalog(spark, *table_source(spark, data_dir, OFFER_CATALOG))


def raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customer_profiles(spark, *table_source(spark, data_dir, CUSTOMER_PROFILE))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_log(spark, *table_source(spark, data_dir, OFFER_EVENTS))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked, cleaned catalog, ready to join."""
    return load_offers(raw_catalog(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer profile."""
    return prepare_customers(raw_profiles(spark, data_dir))


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed event log, staged once per version of the raw log.

    Stored partitioned by event type, so a query reading only receipts or
    only purchases reads only those files, and the JSON payloads are parsed
    once instead of once per query branch.
    """
    staged = staged_table(spark, "parsed_event_log", [table_source(spark, data_dir, OFFER_EVENTS)[0]],
                          lambda session: parse_event_log(raw_events(session, data_dir)), partition_by=["event"], salt=source_digest(payload, events))
    return staged.select(*PARSED_COLUMNS)


def customers_with(spark: SparkSession, data_dir: str, event: str) -> DataFrame:
    """The customers that have such an event, stored once per version of the log, so that joins on them can split a dominant customer."""
    return staged_table(spark, "customers_with", [table_source(spark, data_dir, OFFER_EVENTS)[0]],
                        lambda session: events.customers_with(parsed_log(session, data_dir), event), salt=event + source_digest(payload, events))


def completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct completions per customer, hour and offer, stored once per version of the log."""
    return staged_table(spark, "completion_events", [table_source(spark, data_dir, OFFER_EVENTS)[0]],
                        lambda session: events.completion_events(parsed_log(session, data_dir)), salt=source_digest(payload, events))


def received_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of customers who also purchased, with the catalog attributes."""
    return events.received_offers(parsed_log(spark, data_dir), offers(spark, data_dir), customers_with(spark, data_dir, events.TRANSACTION))


def cohort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of customers who received an offer."""
    return events.cohort_transactions(parsed_log(spark, data_dir), customers_with(spark, data_dir, events.RECEIVED))


def new_attribution(spark: SparkSession, data_dir: str, out: str) -> None:
    """Runs the attribution job into ``out``, in a session that keeps the tasks shuffling the log small."""
    session = job_session(spark)
    run_attribution(session, parsed_log(session, data_dir), offers(session, data_dir), out)


def attribution(spark: SparkSession, data_dir: str) -> AttributionTables:
    """The attribution's tables, which the job stores once per version of the log and the catalog and every report reads."""
    paths = [table_source(spark, data_dir, t)[0] for t in (OFFER_CATALOG, OFFER_EVENTS)]
    folder = staged_run(spark, "attribution", paths, lambda out: new_attribution(spark, data_dir, out),
                        salt=source_digest(payload, catalog, events, timeline, attribution_rules, jobs))
    return AttributionTables(*(spark.read.parquet(f"{folder}/{name}") for name in ATTRIBUTION_TABLES))
