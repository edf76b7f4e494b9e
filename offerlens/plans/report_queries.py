"""Report queries: log health, offer performance, customers and finance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution as attr
from offerlens.operators import customers as cust
from offerlens.operators import events as ev
from offerlens.operators import reports as rep
from offerlens.operators import timeline
from offerlens.operators.lift import wave_lift
from offerlens.plans import inputs
from offerlens.plans.attribution_queries import attribution_tables
from offerlens.plans.base_sql import ATTRIBUTION_CTES, PARSED_LOG_CTES, SPLIT_CTES, with_ctes
from offerlens.plans.customer_queries import STATS_CTES, customer_features_frame, customer_stats_frame

MONEY = "CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE)"


def _money(x: str) -> str:
    return MONEY.format(x=x)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct customers and amount per experiment day and event type."""
    return rep.daily_event_counts(inputs.parsed_log(spark, data_dir))


DAILY_EVENT_COUNTS_SQL = with_ctes(PARSED_LOG_CTES, f"""
SELECT CAST(floor(time / 24) AS BIGINT) AS day, event, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT cid) AS BIGINT) AS customers, {_money('amount')} AS amount_sum
FROM parsed GROUP BY 1, 2
""")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type and lateness band, with the largest delay in hours."""
    return rep.late_event_report(inputs.parsed_log(spark, data_dir))


LATE_EVENT_REPORT_SQL = with_ctes(PARSED_LOG_CTES + """,
delays AS (
  SELECT event, CAST(floor((epoch_us(logged_at) - (epoch_us(TIMESTAMPTZ '2025-09-01 00:00:00+00') + time * 3600000000))
                     / 3600000000) AS BIGINT) AS delay
  FROM parsed
)""", """
SELECT event, CASE WHEN delay < 1 THEN 'on_time' WHEN delay < 24 THEN 'hours' WHEN delay < 168 THEN 'days'
                   ELSE 'week_plus' END AS band,
       CAST(count(*) AS BIGINT) AS events, max(delay) AS max_delay_hours
FROM delays GROUP BY 1, 2
""")

ACTIVITY_CTES = PARSED_LOG_CTES + f""",
activity AS (
  SELECT cid, CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS purchases,
         CAST(count(*) FILTER (WHERE event = 'offer received') AS BIGINT) AS receipts,
         coalesce({_money("CASE WHEN event = 'transaction' THEN amount END")}, 0.0) AS spend
  FROM parsed GROUP BY cid
)"""


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than fifty times the median customer's events."""
    return rep.heavy_accounts(inputs.parsed_log(spark, data_dir))


HEAVY_ACCOUNTS_SQL = with_ctes(ACTIVITY_CTES, """
SELECT cid, events, purchases, receipts, spend, events / (SELECT sum(events) FROM activity) AS share
FROM activity
WHERE events > 50 * (SELECT quantile_disc(events, 0.5) FROM activity)
""")


def non_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of customers never offered anything, and receipts of customers who never bought."""
    return rep.non_cohort_activity(inputs.parsed_log(spark, data_dir))


NON_COHORT_ACTIVITY_SQL = with_ctes(ACTIVITY_CTES, f"""
SELECT 'purchases_without_receipts' AS kind, CAST(coalesce(sum(purchases), 0) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE purchases > 0) AS BIGINT) AS customers, coalesce({_money('spend')}, 0.0) AS amount_sum
FROM activity WHERE receipts = 0
UNION ALL
SELECT 'receipts_without_purchases', CAST(coalesce(sum(receipts), 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE receipts > 0) AS BIGINT), CAST(NULL AS DOUBLE)
FROM activity WHERE purchases = 0
""")


def customers_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers without a usable profile, with the reason and their activity."""
    return rep.customers_without_profile(
        inputs.parsed_log(spark, data_dir), inputs.raw_profiles(spark, data_dir), inputs.customers(spark, data_dir))


CUSTOMERS_WITHOUT_PROFILE_SQL = with_ctes(ACTIVITY_CTES, """
SELECT cid, CASE WHEN cid IN (SELECT id FROM customer_profile WHERE id IS NOT NULL) THEN 'filtered'
                 ELSE 'no_profile' END AS reason,
       events, purchases, spend
FROM activity WHERE cid NOT IN (SELECT id FROM customer_profile WHERE age <= 100 AND id IS NOT NULL)
""")


def unknown_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer events naming no offer or one missing from the catalog."""
    return rep.unknown_offer_events(inputs.parsed_log(spark, data_dir),
                                    inputs.raw_catalog(spark, data_dir).select("id"))


UNKNOWN_OFFER_EVENTS_SQL = with_ctes(PARSED_LOG_CTES, """
SELECT offer, event, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT cid) AS BIGINT) AS customers,
       min(time) AS first_time, max(time) AS last_time
FROM parsed
WHERE event IN ('offer received', 'offer viewed', 'offer completed')
  AND (offer IS NULL OR offer NOT IN (SELECT id FROM offer_catalog WHERE id IS NOT NULL))
GROUP BY offer, event
""")


def completion_reward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions per offer whose reported reward disagrees with the catalog."""
    return rep.completion_reward_check(inputs.raw_events(spark, data_dir), inputs.raw_catalog(spark, data_dir))


COMPLETION_REWARD_CHECK_SQL = with_ctes(PARSED_LOG_CTES, """
SELECT p.offer, CAST(count(*) AS BIGINT) AS completions, max(c.reward) AS catalog_reward,
       CAST(count(*) FILTER (WHERE c.id IS NULL OR p.payload_reward IS NULL OR p.payload_reward <> c.reward) AS BIGINT)
         AS mismatched
FROM parsed p LEFT JOIN offer_catalog c ON p.offer = c.id
WHERE p.event = 'offer completed'
GROUP BY p.offer
""")


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log rows delivered more than once, with their copy count."""
    return rep.duplicate_event_rows(inputs.raw_events(spark, data_dir))


DUPLICATE_EVENT_ROWS_SQL = """
SELECT person, event, time, value, logged_at, CAST(count(*) AS BIGINT) AS copies
FROM offer_events GROUP BY ALL HAVING count(*) > 1
"""


def payload_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event spelling and payload key set, to watch for schema drift."""
    return rep.payload_key_variants(inputs.raw_events(spark, data_dir))


PAYLOAD_KEY_VARIANTS_SQL = """
WITH j AS (
  SELECT event, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM offer_events
)
SELECT event, array_to_string(list_sort(json_keys(j)), ',') AS keys, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE list_contains(list_transform(json_keys(j), lambda k: json_type(j, '$."' || k || '"')),
                                                 'NULL')) AS BIGINT) AS null_values
FROM j GROUP BY 1, 2
"""


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows failing each plausibility rule."""
    return cust.profile_quality_report(inputs.raw_profiles(spark, data_dir))


PROFILE_QUALITY_REPORT_SQL = """
WITH p AS (SELECT *, CAST(became_member_on AS VARCHAR) AS s FROM customer_profile),
copies AS (SELECT count(*) - 1 AS extra FROM customer_profile GROUP BY id, gender, age, income, became_member_on)
SELECT 'age_missing_marker' AS issue, CAST(count(*) FILTER (WHERE age = 118) AS BIGINT) AS rows FROM p
UNION ALL SELECT 'age_over_100', CAST(count(*) FILTER (WHERE age > 100 AND age <> 118) AS BIGINT) FROM p
UNION ALL SELECT 'age_null', CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'gender_null', CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'income_null', CAST(count(*) FILTER (WHERE income IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'income_out_of_bands',
  CAST(count(*) FILTER (WHERE NOT (income / 1000 > 29 AND income / 1000 <= 120)) AS BIGINT) FROM p
UNION ALL SELECT 'member_date_invalid',
  CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(s, '[0-9]{8}') AND try_strptime(s, '%Y%m%d') IS NOT NULL,
                                           false)) AS BIGINT) FROM p
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(extra), 0) AS BIGINT) FROM copies
"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: purchase hours, first and last, and the mean and largest gap between them."""
    bought = timeline.cohort_rows(inputs.parsed_log(spark, data_dir), ev.TRANSACTION, ev.RECEIVED)
    return rep.purchase_gaps(bought.groupBy("cid", F.col("time").alias("transaction_time")).agg(F.sum("copies").alias("copies")))


PURCHASE_GAPS_SQL = with_ctes(SPLIT_CTES + """,
hours AS (SELECT cid, transaction_time, count(*) AS n FROM cohort_transactions GROUP BY ALL),
gaps AS (SELECT *, transaction_time - lag(transaction_time) OVER (PARTITION BY cid ORDER BY transaction_time) AS gap
         FROM hours)""", """
SELECT cid, CAST(sum(n) AS BIGINT) AS purchases, CAST(count(*) AS BIGINT) AS distinct_hours,
       min(transaction_time) AS first_hour, max(transaction_time) AS last_hour,
       CASE WHEN count(*) > 1 THEN (max(transaction_time) - min(transaction_time)) / (count(*) - 1) END AS mean_gap_hours,
       CASE WHEN count(*) > 1 THEN max(gap) END AS max_gap_hours
FROM gaps GROUP BY cid
""")


def response_rate_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per send hour and offer type."""
    return rep.response_rate_by_wave(attribution_tables(spark, data_dir).received_response)


RESPONSE_RATE_BY_WAVE_SQL = with_ctes(ATTRIBUTION_CTES, """
SELECT received_time, offer_type, CAST(count(*) AS BIGINT) AS received, CAST(sum(is_response) AS BIGINT) AS responded,
       sum(is_response) / count(*) AS response_rate, CAST(count(DISTINCT cid) AS BIGINT) AS customers
FROM attribute_responses GROUP BY 1, 2
""")


def response_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate of receipts whose offer uses each delivery channel."""
    return rep.response_rate_by_channel(attribution_tables(spark, data_dir).received_response)


RESPONSE_RATE_BY_CHANNEL_SQL = with_ctes(ATTRIBUTION_CTES, "\nUNION ALL\n".join(f"""
SELECT '{c}' AS channel, CAST(count(*) FILTER (WHERE {c} = 1) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE {c} = 1 AND is_response = 1) AS BIGINT) AS responded,
       count(*) FILTER (WHERE {c} = 1 AND is_response = 1) / nullif(count(*) FILTER (WHERE {c} = 1), 0) AS response_rate
FROM attribute_responses WHERE offeridx IS NOT NULL""" for c in ("email", "mobile", "web", "social")))


def response_rate_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per offer type and demographic band."""
    return rep.response_rate_by_demographic(attribution_tables(spark, data_dir).received_response,
                                            inputs.customers(spark, data_dir))


RESPONSE_RATE_BY_DEMOGRAPHIC_SQL = with_ctes(STATS_CTES, """
SELECT a.offer_type, c.gender, c.age_range, c.income_range, CAST(count(*) AS BIGINT) AS received,
       CAST(sum(a.is_response) AS BIGINT) AS responded, sum(a.is_response) / count(*) AS response_rate
FROM attribute_responses a JOIN clean_profile c ON a.cid = c.cid
GROUP BY 1, 2, 3, 4
""")


def response_rollup_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and responses per offer, per offer type and in total."""
    return rep.response_rollup_by_offer(attribution_tables(spark, data_dir).received_response)


RESPONSE_ROLLUP_BY_OFFER_SQL = with_ctes(ATTRIBUTION_CTES, """
SELECT CAST(CASE grouping(offer_type, received_offer) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       offer_type, received_offer, CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(is_response) AS BIGINT) AS responses, sum(is_response) / count(*) AS response_rate
FROM attribute_responses GROUP BY ROLLUP (offer_type, received_offer)
""")


def response_cube_type_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate for every combination of offer type and gender."""
    return rep.response_cube_type_gender(attribution_tables(spark, data_dir).received_response,
                                         inputs.customers(spark, data_dir))


RESPONSE_CUBE_TYPE_GENDER_SQL = with_ctes(STATS_CTES, """
SELECT CAST(grouping(a.offer_type, c.gender) AS INTEGER) AS grouping, a.offer_type, c.gender,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(a.is_response) AS BIGINT) AS responses,
       sum(a.is_response) / count(*) AS response_rate
FROM attribute_responses a JOIN clean_profile c ON a.cid = c.cid
GROUP BY CUBE (a.offer_type, c.gender)
""")


def repeat_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who received the same offer at several hours, and whether those windows overlapped."""
    received = timeline.cohort_rows(inputs.parsed_log(spark, data_dir), ev.RECEIVED, ev.TRANSACTION)
    receipts = received.select("cid", F.col("time").alias("received_time"), F.col("offer").alias("received_offer"))
    return rep.repeat_receipts(ev.enrich_receipts(receipts, inputs.offers(spark, data_dir)))


REPEAT_RECEIPTS_SQL = with_ctes(SPLIT_CTES + """,
d AS (SELECT DISTINCT cid, received_offer, received_time, duration_hour FROM received_offers WHERE offeridx IS NOT NULL),
g AS (SELECT *, received_time - lag(received_time) OVER (PARTITION BY cid, received_offer ORDER BY received_time) AS gap
      FROM d)""", """
SELECT cid, received_offer, CAST(count(*) AS BIGINT) AS receipts, min(received_time) AS first_time,
       max(received_time) AS last_time, CAST(max(CASE WHEN gap <= duration_hour THEN 1 ELSE 0 END) AS INTEGER) AS overlapping
FROM g GROUP BY 1, 2 HAVING count(*) >= 2
""")


def receipt_pivot_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per customer and catalog offer, as a matrix."""
    n_offers = max(12, inputs.offers(spark, data_dir).count())
    return rep.receipt_pivot_by_offer(inputs.received_offers(spark, data_dir), n_offers)


RECEIPT_PIVOT_BY_OFFER_SQL = with_ctes(SPLIT_CTES, "SELECT cid, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE offeridx = {i}) AS BIGINT) AS offer_{i}" for i in range(12)
) + """, CAST(count(*) FILTER (WHERE offeridx IS NULL) AS BIGINT) AS unknown, CAST(count(*) AS BIGINT) AS total
FROM received_offers GROUP BY cid""")


def overlapping_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt, how many other receipts of the customer were valid at the same time."""
    return rep.overlapping_receipts(
        inputs.received_offers(spark, data_dir))


OVERLAPPING_RECEIPTS_SQL = with_ctes(ATTRIBUTION_CTES, """
SELECT a.cid, a.received_time, a.received_offer, CAST(count(o.cid) AS BIGINT) AS overlaps,
       max(o.reward) AS max_concurrent_reward
FROM receipts a LEFT JOIN receipts o
  ON o.cid = a.cid AND NOT (o.received_time = a.received_time AND o.received_offer = a.received_offer)
 AND o.received_time <= a.received_time + a.duration_hour AND a.received_time <= o.received_time + o.duration_hour
GROUP BY 1, 2, 3
""")


def spend_in_offer_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incentive receipt, spend inside its window against an equally long window before it."""
    return rep.spend_in_offer_window(inputs.parsed_log(spark, data_dir), inputs.offers(spark, data_dir))


SPEND_IN_OFFER_WINDOW_SQL = with_ctes(ATTRIBUTION_CTES + """,
inc AS (SELECT DISTINCT cid, received_time, received_offer, offer_type, duration_hour FROM received_offers
        WHERE offer_type IN ('bogo', 'discount'))""", f"""
SELECT r.cid, r.received_time, r.received_offer, r.offer_type,
       CAST(count(t.cid) FILTER (WHERE t.transaction_time >= r.received_time
                                   AND t.transaction_time <= r.received_time + r.duration_hour) AS BIGINT) AS purchases_during,
       coalesce({_money("CASE WHEN t.transaction_time >= r.received_time AND t.transaction_time <= r.received_time + r.duration_hour THEN t.amount END")}, 0.0) AS spend_during,
       CAST(count(t.cid) FILTER (WHERE t.transaction_time >= r.received_time - r.duration_hour
                                   AND t.transaction_time < r.received_time) AS BIGINT) AS purchases_before,
       coalesce({_money("CASE WHEN t.transaction_time >= r.received_time - r.duration_hour AND t.transaction_time < r.received_time THEN t.amount END")}, 0.0) AS spend_before
FROM inc r LEFT JOIN cohort_transactions t ON t.cid = r.cid
GROUP BY 1, 2, 3, 4
""")


def view_uplift_by_offer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate inside the window for receipts viewed in time against those not viewed."""
    t = attribution_tables(spark, data_dir)
    return rep.view_uplift_by_offer_type(t.received_response, t.received_view, t.transaction_response, inputs.offers(spark, data_dir))


VIEW_UPLIFT_BY_OFFER_TYPE_SQL = with_ctes(ATTRIBUTION_CTES + """,
flags AS (
  SELECT r.offer_type,
         CASE WHEN EXISTS (SELECT 1 FROM first_valid_views f WHERE f.cid = r.cid AND f.received_offer = r.received_offer
                                                              AND f.received_time = r.received_time) THEN 1 ELSE 0 END AS viewed,
         CASE WHEN EXISTS (SELECT 1 FROM cohort_transactions t WHERE t.cid = r.cid
                             AND t.transaction_time >= r.received_time
                             AND t.transaction_time <= r.received_time + r.duration_hour
                             AND t.amount >= r.difficulty) THEN 1 ELSE 0 END AS bought
  FROM receipts r
)""", """
SELECT offer_type, CAST(viewed AS INTEGER) AS viewed, CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(bought) AS BIGINT) AS bought, sum(bought) / count(*) AS buy_rate
FROM flags GROUP BY 1, 2
""")


def offer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: receipts, views, conversions, responses, revenue and reward cost."""
    t = attribution_tables(spark, data_dir)
    return rep.offer_scorecard(inputs.received_offers(spark, data_dir), t.received_view, t.received_view_comp, t.response, inputs.offers(spark, data_dir))


OFFER_SCORECARD_SQL = with_ctes(ATTRIBUTION_CTES, f"""
SELECT b.received_offer, c.offer_type, b.received, b.distinct_receipts,
       CAST(coalesce(v.n, 0) AS BIGINT) AS viewed, CAST(coalesce(k.n, 0) AS BIGINT) AS converted,
       CAST(coalesce(s.n, 0) AS BIGINT) AS responded, coalesce(s.revenue, 0.0) AS revenue,
       CAST(coalesce(s.n, 0) * coalesce(c.reward, 0) AS BIGINT) AS reward_cost,
       coalesce(v.n, 0) / b.distinct_receipts AS view_rate, coalesce(s.n, 0) / b.distinct_receipts AS response_rate
FROM (SELECT received_offer, CAST(count(*) AS BIGINT) AS received,
             CAST(count(DISTINCT (cid, received_time)) AS BIGINT) AS distinct_receipts
      FROM received_offers GROUP BY 1) b
LEFT JOIN (SELECT received_offer, count(*) AS n FROM first_valid_views GROUP BY 1) v ON v.received_offer = b.received_offer
LEFT JOIN (SELECT received_offer, count(*) AS n FROM offer_conversions GROUP BY 1) k ON k.received_offer = b.received_offer
LEFT JOIN (SELECT received_offer, count(*) AS n, {_money('amount')} AS revenue FROM offer_responses GROUP BY 1) s
  ON s.received_offer = b.received_offer
LEFT JOIN catalog c ON c.offerid = b.received_offer
""")


def response_latency_by_offer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from receipt to view and from view to purchase, per offer type."""
    return rep.response_latency_by_offer_type(attribution_tables(spark, data_dir).response,
                                              inputs.offers(spark, data_dir))


RESPONSE_LATENCY_BY_OFFER_TYPE_SQL = with_ctes(ATTRIBUTION_CTES, """
SELECT c.offer_type, CAST(count(*) AS BIGINT) AS responses,
       avg(r.viewed_time - r.received_time) AS view_hours_mean, max(r.viewed_time - r.received_time) AS view_hours_max,
       avg(r.transaction_time - r.viewed_time) AS buy_hours_mean, max(r.transaction_time - r.viewed_time) AS buy_hours_max,
       CAST(quantile_disc(r.transaction_time - r.viewed_time, 0.5) AS BIGINT) AS buy_hours_median
FROM offer_responses r LEFT JOIN catalog c ON c.offerid = r.received_offer
GROUP BY 1
""")


def hourly_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per hour, and the part credited to offers."""
    return rep.hourly_purchase_totals(attribution_tables(spark, data_dir).transaction_response)


HOURLY_PURCHASE_TOTALS_SQL = with_ctes(ATTRIBUTION_CTES, f"""
SELECT transaction_time, CAST(count(*) AS BIGINT) AS purchases, {_money('amount')} AS revenue,
       CAST(count(*) FILTER (WHERE is_offer = 1) AS BIGINT) AS offer_purchases,
       coalesce({_money('CASE WHEN is_offer = 1 THEN amount END')}, 0.0) AS offer_revenue
FROM purchase_attribution GROUP BY 1
""")


def reward_liability_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward cost and revenue of credited purchases per day and offer type."""
    return rep.reward_liability_by_day(attribution_tables(spark, data_dir).transaction_response)


REWARD_LIABILITY_BY_DAY_SQL = with_ctes(ATTRIBUTION_CTES, f"""
SELECT CAST(floor(transaction_time / 24) AS BIGINT) AS day, offer_type, CAST(count(*) AS BIGINT) AS responses,
       CAST(sum(reward) AS BIGINT) AS reward_total, {_money('amount')} AS revenue
FROM purchase_attribution WHERE is_offer = 1 GROUP BY 1, 2
""")


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest spend."""
    return rep.top_customers_by_spend(customer_stats_frame(spark, data_dir))


TOP_CUSTOMERS_BY_SPEND_SQL = with_ctes(STATS_CTES, """
SELECT CAST(row_number() OVER (ORDER BY amount_tr_sum DESC, cid) AS INTEGER) AS rank, cid, amount_tr_sum,
       transaction_time_tr_count, amount_offer_sum
FROM customer_stats ORDER BY rank LIMIT 100
""")


def spend_by_member_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, spend and offer-credited share of spend per join-year band."""
    return rep.spend_by_member_year(customer_features_frame(spark, data_dir))


SPEND_BY_MEMBER_YEAR_SQL = with_ctes(STATS_CTES, f"""
SELECT became_member_year, CAST(count(*) AS BIGINT) AS customers, {_money('amount_tr_sum')} AS spend,
       coalesce({_money('amount_offer_sum')}, 0.0) AS offer_spend,
       coalesce({_money('amount_offer_sum')}, 0.0) / nullif({_money('amount_tr_sum')}, 0) AS offer_spend_share,
       avg(transaction_time_tr_count) AS mean_purchases
FROM customer_features GROUP BY 1
""")


def responder_spend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending of customers who responded at least once against those who never did, by gender."""
    return rep.responder_spend_comparison(customer_features_frame(spark, data_dir))


RESPONDER_SPEND_COMPARISON_SQL = with_ctes(STATS_CTES, """
SELECT gender, CAST(CASE WHEN is_offer_tr_sum > 0 THEN 1 ELSE 0 END AS INTEGER) AS responder,
       CAST(count(*) AS BIGINT) AS customers, avg(amount_tr_sum) AS mean_spend, avg(amount_tr_mean) AS mean_purchase,
       avg(transaction_time_tr_count) AS mean_purchases
FROM customer_features GROUP BY 1, 2
""")


def approx_distinct_customers_by_offer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct recipients per offer and day."""
    return rep.approx_distinct_customers_by_offer_day(inputs.parsed_log(spark, data_dir))


def approx_spend_quantiles_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of customers' total spend per gender."""
    features = customer_features_frame(spark, data_dir)
    return rep.approx_quantiles(features, "gender", "amount_tr_sum", (0.1, 0.25, 0.5, 0.75, 0.9))


def approx_amount_quantiles_by_offer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of responding purchase amounts per offer type."""
    responses = attribution_tables(spark, data_dir).response
    offers = inputs.offers(spark, data_dir).select(F.col("offerid").alias("received_offer"), "offer_type")
    typed = responses.join(offers, "received_offer", "left")
    return rep.approx_quantiles(typed, "offer_type", "amount", (0.05, 0.25, 0.5, 0.75, 0.95))


def claim_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offers take purchase credit from which."""
    t = attribution_tables(spark, data_dir)
    return rep.claim_cannibalization(t.received_view_comp, t.transaction_response)


CLAIM_CANNIBALIZATION_SQL = with_ctes(ATTRIBUTION_CTES, f"""
SELECT c.received_offer AS losing_offer, p.received_offer AS winning_offer, CAST(count(*) AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE c.reward = p.reward) AS BIGINT) AS tied_on_reward,
       {_money('c.amount')} AS purchase_amount
FROM offer_conversions c
JOIN purchase_attribution p
  ON c.cid = p.cid AND c.transaction_time = p.transaction_time AND c.amount = p.amount AND p.is_offer = 1
WHERE NOT (c.received_offer = p.received_offer AND c.received_time = p.received_time)
GROUP BY 1, 2
""")


def wave_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each offer of each wave added to its recipients' spending, against customers the wave left out."""
    return wave_lift(inputs.parsed_log(spark, data_dir), inputs.customers(spark, data_dir), inputs.offers(spark, data_dir)).drop("segment")


WAVE_HOLDOUT_LIFT_SQL = with_ctes(PARSED_LOG_CTES, """,
people AS (SELECT DISTINCT id AS cid FROM customer_profile WHERE age <= 100),
sent AS (SELECT DISTINCT cid, time AS wave_time, offer FROM parsed WHERE event = 'offer received' AND cid IN (SELECT cid FROM people)),
waves AS (SELECT DISTINCT wave_time, offer, offer_type, duration_hour FROM sent JOIN catalog ON offer = offerid),
spending AS (
  SELECT w.wave_time, w.offer, w.offer_type, p.cid, coalesce(sum(t.amount), 0) AS spend
  FROM waves w CROSS JOIN people p
  LEFT JOIN parsed t ON t.cid = p.cid AND t.event = 'transaction' AND t.time BETWEEN w.wave_time AND w.wave_time + w.duration_hour
  GROUP BY ALL
),
grouped AS (
  SELECT s.*, r.cid IS NOT NULL AS is_treated, a.cid IS NULL AS is_control
  FROM spending s
  LEFT JOIN sent r ON r.cid = s.cid AND r.wave_time = s.wave_time AND r.offer = s.offer
  LEFT JOIN (SELECT DISTINCT cid, wave_time FROM sent) a ON a.cid = s.cid AND a.wave_time = s.wave_time
)
SELECT wave_time, offer, offer_type, count(*) FILTER (WHERE is_treated) AS treated, count(*) FILTER (WHERE is_control) AS control,
       avg(spend) FILTER (WHERE is_treated) AS treated_spend, avg(spend) FILTER (WHERE is_control) AS control_spend,
       avg(spend) FILTER (WHERE is_treated) - avg(spend) FILTER (WHERE is_control) AS lift,
       sqrt(var_samp(spend) FILTER (WHERE is_treated) / count(*) FILTER (WHERE is_treated)
            + var_samp(spend) FILTER (WHERE is_control) / count(*) FILTER (WHERE is_control)) AS lift_error
FROM grouped GROUP BY ALL
""")
