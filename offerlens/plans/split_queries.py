"""Queries over the cleaned inputs and the four typed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import events as ev
from offerlens.operators.catalog import check_catalog, prepare_offers
from offerlens.plans import inputs
from offerlens.plans.base_sql import PARSED_LOG_CTES, SPLIT_CTES, with_ctes
from offerlens.plans.jobs import run_split
from offerlens.sources.storage import new_run_dir, write_and_reload, write_and_reload_all


def load_offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog, after rejecting a catalog whose offer ids repeat."""
    raw = inputs.raw_catalog(spark, data_dir)
    check_catalog(raw)
    return prepare_offers(raw)


CLEANED_CATALOG_SQL = with_ctes(PARSED_LOG_CTES, "SELECT * FROM catalog")


def load_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned profile table, written to a run folder and read back."""
    out = new_run_dir(spark, "customer_profiles")
    return write_and_reload(spark, inputs.customers(spark, data_dir), f"{out}/customers")


CLEANED_PROFILE_SQL = """
WITH kept AS (SELECT DISTINCT * FROM customer_profile WHERE age <= 100),
parts AS (
  SELECT *, CAST(became_member_on AS VARCHAR) AS s, income / 1000 AS income_k FROM kept
),
digits AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(s, 1, 4), '[0-9]+') THEN TRY_CAST(substr(s, 1, 4) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(substr(s, 5, 2), '[0-9]+') THEN TRY_CAST(substr(s, 5, 2) AS INTEGER) END AS m
  FROM parts
)
SELECT id AS cid, gender, age, became_member_on, income_k AS income, m AS became_member_month,
  CASE WHEN y > 2012 AND y <= 2014 THEN '(2012, 2014]' WHEN y > 2014 AND y <= 2016 THEN '(2014, 2016]'
       WHEN y > 2016 AND y <= 2018 THEN '(2016, 2018]' END AS became_member_year,
  CASE WHEN age > 17 AND age <= 35 THEN '(17, 35]' WHEN age > 35 AND age <= 55 THEN '(35, 55]'
       WHEN age > 55 AND age <= 75 THEN '(55, 75]' WHEN age > 75 AND age <= 100 THEN '(75, 100]' END AS age_range,
  CASE WHEN income_k > 29 AND income_k <= 45 THEN '(29, 45]' WHEN income_k > 45 AND income_k <= 60 THEN '(45, 60]'
       WHEN income_k > 60 AND income_k <= 75 THEN '(60, 75]' WHEN income_k > 75 AND income_k <= 90 THEN '(75, 90]'
       WHEN income_k > 90 AND income_k <= 120 THEN '(90, 120]' END AS income_range
FROM digits
"""


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log; the run also writes the quarantine beside it."""
    out = new_run_dir(spark, "event_log")
    staged = write_and_reload(spark, ev.with_parsed_payload(inputs.raw_events(spark, data_dir)), f"{out}/staged")
    parsed = staged.where("reason IS NULL").selectExpr("person AS cid", "event", "time", "offer", "amount",
                                                        "logged_at")
    # Both are filters of the stored rows, written side by side.
    stored = write_and_reload_all(spark, {
        "quarantine": staged.where("reason IS NOT NULL").select(*ev.RAW_COLUMNS, "reason"), "parsed": parsed,
    }, out)
    return stored["parsed"]


PARSED_LOG_SQL = with_ctes(
    PARSED_LOG_CTES, "SELECT cid, event, time, offer, amount, logged_at FROM parsed"
)


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their reason, written to a quarantine folder."""
    out = new_run_dir(spark, "quarantine")
    return write_and_reload(spark, ev.quarantine_events(inputs.raw_events(spark, data_dir)), f"{out}/quarantine")


QUARANTINE_SQL = with_ctes(
    PARSED_LOG_CTES,
    "SELECT person, event, time, value, logged_at, reason FROM parsed_payload WHERE reason IS NOT NULL",
)


def received_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of customers who also purchased, with the offer's catalog attributes."""
    return inputs.received_offers(spark, data_dir)


RECEIVED_OFFERS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM received_offers")


def viewed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer view of the parsed log."""
    return ev.viewed_offers(inputs.parsed_log(spark, data_dir))


VIEWED_OFFERS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM viewed_offers")


def cohort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of customers who received at least one offer."""
    return inputs.cohort_transactions(spark, data_dir)


COHORT_TRANSACTIONS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM cohort_transactions")


def priced_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct completions paired with every purchase of the customer in the completion's hour."""
    return ev.priced_completions(inputs.parsed_log(spark, data_dir), inputs.completion_events(spark, data_dir))


PRICED_COMPLETIONS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM priced_completions")


def completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct completions per customer, hour and offer."""
    return inputs.completion_events(spark, data_dir)


COMPLETION_EVENTS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM completion_events")


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the split job (four tables and the quarantine written to a new run
    folder, from the once-parsed log) and returns the stored tables tagged and stacked."""
    out = new_run_dir(spark, "split_events")
    run = run_split(spark, inputs.parsed_log(spark, data_dir), ev.quarantine_events(inputs.raw_events(spark, data_dir)),
                    inputs.offers(spark, data_dir), out)
    return ev.stack_split_tables(ev.SplitTables(run.received, run.viewed, run.transaction, run.completed))


SPLIT_EVENTS_SQL = with_ctes(
    SPLIT_CTES,
    """
SELECT 'received' AS kind, cid, received_time AS time, received_offer AS offer, CAST(NULL AS DOUBLE) AS amount
FROM received_offers
UNION ALL SELECT 'viewed', cid, viewed_time, viewed_offer, CAST(NULL AS DOUBLE) FROM viewed_offers
UNION ALL SELECT 'transaction', cid, transaction_time, CAST(NULL AS VARCHAR), amount FROM cohort_transactions
UNION ALL SELECT 'completed', cid, transaction_time, completed_offer, amount FROM priced_completions
""",
)


def offer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the recipient, buyer and cohort populations.

    One aggregation marks each customer as recipient and/or buyer; a second,
    global one counts the five populations.
    """
    parsed = inputs.parsed_log(spark, data_dir)
    per_cid = parsed.where(F.col("event").isin(ev.RECEIVED, ev.TRANSACTION)).groupBy("cid").agg(
        F.max(F.col("event") == ev.RECEIVED).alias("r"), F.max(F.col("event") == ev.TRANSACTION).alias("b")
    )
    totals = per_cid.agg(
        F.count_if("r").alias("recipients"),
        F.count_if("b").alias("buyers"),
        F.count_if(F.col("r") & F.col("b")).alias("cohort"),
        F.count_if(F.col("r") & ~F.col("b")).alias("recipients_only"),
        F.count_if(~F.col("r") & F.col("b")).alias("buyers_only"),
    )
    names = ["recipients", "buyers", "cohort", "recipients_only", "buyers_only"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) AS (population, customers)")


OFFER_COHORT_SQL = with_ctes(
    SPLIT_CTES,
    """
SELECT 'recipients' AS population, CAST(count(*) AS BIGINT) AS customers FROM recipients
UNION ALL SELECT 'buyers', CAST(count(*) AS BIGINT) FROM buyers
UNION ALL SELECT 'cohort', CAST(count(*) AS BIGINT) FROM recipients WHERE cid IN (SELECT cid FROM buyers)
UNION ALL SELECT 'recipients_only', CAST(count(*) AS BIGINT) FROM recipients WHERE cid NOT IN (SELECT cid FROM buyers)
UNION ALL SELECT 'buyers_only', CAST(count(*) AS BIGINT) FROM buyers WHERE cid NOT IN (SELECT cid FROM recipients)
""",
)


def _profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw_profiles(spark, data_dir).where(F.col("id").isNotNull()).select(
        F.col("id").alias("cid")).distinct().withColumn("has_profile", F.lit(True))


def recipient_buyer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort customers with their receipt and purchase counts and whether they have a profile."""
    parsed = inputs.parsed_log(spark, data_dir)
    per_cid = parsed.groupBy("cid").agg(
        F.count_if(F.col("event") == ev.RECEIVED).alias("receipts"),
        F.count_if(F.col("event") == ev.TRANSACTION).alias("purchases"),
    ).where((F.col("receipts") > 0) & (F.col("purchases") > 0))
    return per_cid.join(_profile_ids(spark, data_dir), "cid", "left").select(
        "cid", "receipts", "purchases", F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile")
    )


RECIPIENT_BUYER_COHORT_SQL = with_ctes(
    SPLIT_CTES,
    """
SELECT cid, CAST(count_if(event = 'offer received') AS BIGINT) AS receipts,
       CAST(count_if(event = 'transaction') AS BIGINT) AS purchases,
       cid IN (SELECT id FROM customer_profile WHERE id IS NOT NULL) AS has_profile
FROM parsed GROUP BY cid
HAVING count_if(event = 'offer received') > 0 AND count_if(event = 'transaction') > 0
""",
)


def recipients_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who received offers but never bought: left out of the attribution."""
    parsed = inputs.parsed_log(spark, data_dir)
    per_cid = parsed.groupBy("cid").agg(
        F.count_if(F.col("event") == ev.RECEIVED).alias("receipts"),
        F.count_if(F.col("event") == ev.VIEWED).alias("views"),
        F.count_if(F.col("event") == ev.COMPLETED).alias("completions"),
        F.count_if(F.col("event") == ev.TRANSACTION).alias("_purchases"),
    ).where((F.col("receipts") > 0) & (F.col("_purchases") == 0))
    return per_cid.join(_profile_ids(spark, data_dir), "cid", "left").select(
        "cid", "receipts", "views", "completions",
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
    )


RECIPIENTS_WITHOUT_PURCHASE_SQL = with_ctes(
    SPLIT_CTES,
    """
SELECT cid, CAST(count_if(event = 'offer received') AS BIGINT) AS receipts,
       CAST(count_if(event = 'offer viewed') AS BIGINT) AS views,
       CAST(count_if(event = 'offer completed') AS BIGINT) AS completions,
       cid IN (SELECT id FROM customer_profile WHERE id IS NOT NULL) AS has_profile
FROM parsed GROUP BY cid
HAVING count_if(event = 'offer received') > 0 AND count_if(event = 'transaction') = 0
""",
)


ROUTE_COLUMNS = ["route", "cid", "received_time", "received_offer", "offer_type", "difficulty", "duration_hour"]


def route_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts tagged with their funnel; writes the informational and incentive
    receipt tables, partitioned by route, and returns them stacked."""
    received = inputs.received_offers(spark, data_dir)
    routed = received.select(
        F.when(F.col("offer_type").eqNullSafe("informational"), F.lit("informational"))
        .otherwise(F.lit("incentive")).alias("route"),
        *ROUTE_COLUMNS[1:],
    )
    out = new_run_dir(spark, "route_receipts")
    stored = write_and_reload(spark, routed, f"{out}/receipts", partition_by=["route"])
    return stored.select(*ROUTE_COLUMNS)


ROUTE_RECEIPTS_SQL = with_ctes(
    SPLIT_CTES,
    """
SELECT CASE WHEN offer_type = 'informational' THEN 'informational' ELSE 'incentive' END AS route,
       cid, received_time, received_offer, offer_type, difficulty, duration_hour
FROM received_offers
""",
)
