"""Queries of per-customer statistics and the customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import stats as st
from offerlens.plans import inputs
from offerlens.plans.attribution_queries import attribution_tables
from offerlens.plans.base_sql import ATTRIBUTION_CTES, with_ctes
from offerlens.sources.storage import new_run_dir, write_and_reload

# Per-customer statistics in plain SQL, appended to the attribution chain.
STATS_CTES = ATTRIBUTION_CTES + """,
purchase_stats AS (
  SELECT cid, min(amount) AS amount_tr_amin, max(amount) AS amount_tr_amax, CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) / count(amount) AS amount_tr_mean,
         CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS amount_tr_sum, CAST(count(*) AS BIGINT) AS transaction_time_tr_count,
         CAST(count(*) FILTER (WHERE is_offer = 1) AS BIGINT) AS is_offer_tr_sum
  FROM purchase_attribution GROUP BY cid
),
receipt_stats AS (
  SELECT cid, CAST(count(*) AS BIGINT) AS received_time_rece_count,
         CAST(count(*) FILTER (WHERE offer_type = 'bogo') AS BIGINT) AS bogo_rece_sum,
         CAST(count(*) FILTER (WHERE offer_type = 'discount') AS BIGINT) AS discount_rece_sum,
         CAST(count(*) FILTER (WHERE offer_type = 'informational') AS BIGINT) AS informational_rece_sum,
         CAST(coalesce(sum(social), 0) AS BIGINT) AS social_rece_sum,
         min(difficulty) AS difficulty_rece_amin, max(difficulty) AS difficulty_rece_amax,
         avg(difficulty) AS difficulty_rece_mean
  FROM attribute_responses GROUP BY cid
),
response_stats AS (
  SELECT cid, CAST(count(*) FILTER (WHERE offer_type = 'bogo') AS BIGINT) AS bogo_offer_sum,
         CAST(count(*) FILTER (WHERE offer_type = 'discount') AS BIGINT) AS discount_offer_sum,
         CAST(count(*) FILTER (WHERE offer_type = 'informational') AS BIGINT) AS informational_offer_sum,
         CAST(coalesce(sum(social), 0) AS BIGINT) AS social_offer_sum,
         min(difficulty) AS difficulty_offer_amin, max(difficulty) AS difficulty_offer_amax,
         avg(difficulty) AS difficulty_offer_mean,
         min(amount) AS amount_offer_amin, max(amount) AS amount_offer_amax, CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) / count(amount) AS amount_offer_mean,
         CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS amount_offer_sum
  FROM attribute_responses WHERE is_response = 1 GROUP BY cid
),
customer_stats AS (
  SELECT p.cid, p.* EXCLUDE (cid), r.* EXCLUDE (cid), s.* EXCLUDE (cid)
  FROM purchase_stats p LEFT JOIN receipt_stats r ON p.cid = r.cid LEFT JOIN response_stats s ON p.cid = s.cid
),
clean_profile AS (
  SELECT id AS cid, gender, age, income / 1000 AS income,
         CASE WHEN regexp_full_match(substr(CAST(became_member_on AS VARCHAR), 5, 2), '[0-9]+')
              THEN TRY_CAST(substr(CAST(became_member_on AS VARCHAR), 5, 2) AS INTEGER) END AS became_member_month,
         CASE WHEN y > 2012 AND y <= 2014 THEN '(2012, 2014]' WHEN y > 2014 AND y <= 2016 THEN '(2014, 2016]'
              WHEN y > 2016 AND y <= 2018 THEN '(2016, 2018]' END AS became_member_year,
         CASE WHEN age > 17 AND age <= 35 THEN '(17, 35]' WHEN age > 35 AND age <= 55 THEN '(35, 55]'
              WHEN age > 55 AND age <= 75 THEN '(55, 75]' WHEN age > 75 AND age <= 100 THEN '(75, 100]' END AS age_range,
         CASE WHEN income / 1000 > 29 AND income / 1000 <= 45 THEN '(29, 45]'
              WHEN income / 1000 > 45 AND income / 1000 <= 60 THEN '(45, 60]'
              WHEN income / 1000 > 60 AND income / 1000 <= 75 THEN '(60, 75]'
              WHEN income / 1000 > 75 AND income / 1000 <= 90 THEN '(75, 90]'
              WHEN income / 1000 > 90 AND income / 1000 <= 120 THEN '(90, 120]' END AS income_range
  FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(substr(CAST(became_member_on AS VARCHAR), 1, 4), '[0-9]+')
                                THEN TRY_CAST(substr(CAST(became_member_on AS VARCHAR), 1, 4) AS INTEGER) END AS y
        FROM customer_profile WHERE age <= 100)
),
customer_features AS (
  SELECT s.*, c.gender, c.age, c.income, c.became_member_month, c.became_member_year, c.age_range, c.income_range,
         is_offer_tr_sum / nullif(transaction_time_tr_count, 0) AS offer_count_ratio,
         amount_offer_sum / nullif(amount_tr_sum, 0) AS offer_amount_ratio,
         bogo_offer_sum / nullif(is_offer_tr_sum, 0) AS bogo_offer_ratio,
         discount_offer_sum / nullif(is_offer_tr_sum, 0) AS discount_offer_ratio,
         informational_offer_sum / nullif(is_offer_tr_sum, 0) AS informational_offer_ratio,
         social_offer_sum / nullif(is_offer_tr_sum, 0) AS social_offer_ratio,
         difficulty_offer_amax / nullif(amount_offer_amax, 0) AS difficulty_offer_ratio
  FROM customer_stats s JOIN clean_profile c ON s.cid = c.cid
)"""


def purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchasing customer: spend statistics, purchase count and purchases credited to offers."""
    return st.purchase_stats(attribution_tables(spark, data_dir).transaction_response)


PURCHASE_STATS_SQL = with_ctes(STATS_CTES, "SELECT * FROM purchase_stats")


def receipt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: offers received by kind and the range of their difficulty."""
    return st.receipt_stats(attribution_tables(spark, data_dir).received_response)


RECEIPT_STATS_SQL = with_ctes(STATS_CTES, "SELECT * FROM receipt_stats")


def response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per responding customer: responses by kind, difficulty range and credited spend."""
    return st.response_stats(attribution_tables(spark, data_dir).received_response)


RESPONSE_STATS_SQL = with_ctes(STATS_CTES, "SELECT * FROM response_stats")


def customer_stats_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 per-customer statistics as a lazy plan."""
    t = attribution_tables(spark, data_dir)
    return st.customer_stats(t.transaction_response, t.received_response)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 statistics per purchasing customer."""
    return customer_stats_frame(spark, data_dir)


CUSTOMER_STATS_SQL = with_ctes(STATS_CTES, "SELECT * FROM customer_stats")


def customer_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table as a lazy plan."""
    return st.customer_features(customer_stats_frame(spark, data_dir), inputs.customers(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the customer feature table to a new run folder and returns it."""
    out = new_run_dir(spark, "customer_features")
    return write_and_reload(spark, customer_features_frame(spark, data_dir), f"{out}/customer_features")


CUSTOMER_FEATURES_SQL = with_ctes(STATS_CTES, "SELECT * FROM customer_features")
