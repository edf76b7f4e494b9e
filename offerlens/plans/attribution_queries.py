"""Queries of the attribution: views, funnels, credited purchases, responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution as attr
from offerlens.operators import events as ev
from offerlens.plans import inputs
from offerlens.plans.base_sql import ATTRIBUTION_CTES, with_ctes
from offerlens.sources.storage import new_run_dir


def attribution_tables(spark: SparkSession, data_dir: str) -> attr.AttributionTables:
    """The stored attribution of a data folder."""
    return inputs.attribution(spark, data_dir)


def first_valid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct receipt of a known offer with its earliest view inside the validity window."""
    return attribution_tables(spark, data_dir).received_view


FIRST_VALID_VIEWS_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM first_valid_views")


def informational_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed informational receipts with their first purchase inside the window, not before the view."""
    return attribution_tables(spark, data_dir).received_view_comp.where(F.col("offer_type") == attr.INFORMATIONAL)


INFORMATIONAL_FUNNEL_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM informational_funnel")


def incentive_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed BOGO and discount receipts with their first completed purchase that alone reaches the difficulty."""
    return attribution_tables(spark, data_dir).received_view_comp.where(F.col("offer_type").isin(*attr.INCENTIVE_TYPES))


INCENTIVE_FUNNEL_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM incentive_funnel")


def offer_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both funnels' conversions stacked: each viewed receipt with its first qualifying purchase."""
    return attribution_tables(spark, data_dir).received_view_comp


OFFER_CONVERSIONS_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM offer_conversions")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct purchase, credited to the highest-reward conversion that claims it, if any."""
    return attribution_tables(spark, data_dir).transaction_response


PURCHASE_ATTRIBUTION_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM purchase_attribution")


def offer_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversions that won their purchase."""
    return attribution_tables(spark, data_dir).response


OFFER_RESPONSES_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM offer_responses")


def attribute_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the attribution job, writing every step to a new run folder, and
    returns the stored flagged receipts."""
    out = new_run_dir(spark, "attribution")
    inputs.new_attribution(spark, data_dir, out)
    return spark.read.parquet(f"{out}/attribute_responses")


ATTRIBUTE_RESPONSES_SQL = with_ctes(ATTRIBUTION_CTES, "SELECT * FROM attribute_responses")


def response_rate_by_offer(flagged: DataFrame) -> DataFrame:
    """Receipts, responses and response rate per offer type (NULL type = unknown offer)."""
    return flagged.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum("is_response").cast("bigint").alias("responded"),
    ).withColumn("response_rate", F.col("responded") / F.col("received"))


def response_rate_by_offer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of received offers that got a response, by offer type."""
    return response_rate_by_offer(attribution_tables(spark, data_dir).received_response)


RESPONSE_RATE_BY_OFFER_TYPE_SQL = with_ctes(
    ATTRIBUTION_CTES,
    """
SELECT offer_type, CAST(count(*) AS BIGINT) AS received, CAST(sum(is_response) AS BIGINT) AS responded,
       sum(is_response) / count(*) AS response_rate
FROM attribute_responses GROUP BY offer_type
""",
)


def contested_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases claimed by two or more conversions, with the claim count, the top-reward ties and the winner."""
    t = attribution_tables(spark, data_dir)
    return attr.contested_purchases(t.received_view_comp, t.transaction_response)


CONTESTED_PURCHASES_SQL = with_ctes(
    ATTRIBUTION_CTES,
    """
SELECT c.cid, c.transaction_time, c.amount, CAST(count(*) AS BIGINT) AS claims,
       CAST(count_if(c.reward = m.top) AS BIGINT) AS tied_on_reward,
       any_value(p.received_offer) AS winner_offer, any_value(p.received_time) AS winner_received_time
FROM offer_conversions c
JOIN (SELECT cid, transaction_time, amount, max(reward) AS top FROM offer_conversions GROUP BY ALL) m
  ON c.cid = m.cid AND c.transaction_time = m.transaction_time AND c.amount = m.amount
JOIN purchase_attribution p
  ON c.cid = p.cid AND c.transaction_time = p.transaction_time AND c.amount = p.amount
GROUP BY c.cid, c.transaction_time, c.amount
HAVING count(*) >= 2
""",
)


def unviewed_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incentive receipts completed inside their window without a valid view: rewards paid without influence."""
    parsed = inputs.parsed_log(spark, data_dir)
    evidence = attr.completion_evidence(ev.completion_events(parsed), ev.hourly_best_purchase(ev.all_transactions(parsed)))
    return attr.unviewed_completions(inputs.received_offers(spark, data_dir), attribution_tables(spark, data_dir).received_view, evidence)


UNVIEWED_COMPLETIONS_SQL = with_ctes(
    ATTRIBUTION_CTES,
    """
SELECT r.cid, r.received_offer, r.received_time, r.offer_type, r.reward,
       min(p.transaction_time) AS first_completion_time
FROM receipts r
JOIN priced_completions p
  ON p.cid = r.cid AND p.completed_offer = r.received_offer AND p.transaction_time IS NOT NULL
 AND p.transaction_time >= r.received_time AND p.transaction_time <= r.received_time + r.duration_hour
 AND p.amount >= r.difficulty
WHERE r.offer_type IN ('bogo', 'discount')
  AND NOT EXISTS (SELECT 1 FROM first_valid_views f
                  WHERE f.cid = r.cid AND f.received_offer = r.received_offer AND f.received_time = r.received_time)
GROUP BY r.cid, r.received_offer, r.received_time, r.offer_type, r.reward
""",
)
