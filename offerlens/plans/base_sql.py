"""The attribution chain in plain SQL, as common table expressions.

These statements restate, in the most direct form, what each table of the
chain holds: brute-force joins and row numbering, no bucketing, no hourly
reduction.  Query modules append a final SELECT; the tests run the result in
DuckDB over the same parquet files, registered as views named
``offer_catalog``, ``customer_profile`` and ``offer_events``.
"""

PARSED_LOG_CTES = """
payload AS (
  SELECT person, event, time, value, logged_at,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM offer_events
),
parsed_payload AS (
  SELECT person, event, time, value, logged_at,
         CASE WHEN j IS NULL THEN NULL
              WHEN list_contains(json_keys(j), 'offer id') THEN j->>'$."offer id"'
              ELSE j->>'$.offer_id' END AS offer,
         TRY_CAST(j->>'$.amount' AS DOUBLE) AS amount,
         TRY_CAST(j->>'$.reward' AS BIGINT) AS payload_reward,
         CASE WHEN person IS NULL THEN 'null_person'
              WHEN time IS NULL THEN 'null_time'
              WHEN event IS NULL OR event NOT IN ('offer received', 'offer viewed', 'offer completed', 'transaction')
                THEN 'unknown_event'
              WHEN event = 'transaction' AND TRY_CAST(j->>'$.amount' AS DOUBLE) IS NULL THEN 'no_amount'
         END AS reason
  FROM payload
),
parsed AS (
  SELECT person AS cid, event, time, offer, amount, logged_at, payload_reward
  FROM parsed_payload WHERE reason IS NULL
),
catalog AS (
  SELECT id AS offerid,
         CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS offeridx,
         reward, difficulty, duration AS duration_day, offer_type, duration * 24 AS duration_hour,
         CAST(CASE WHEN list_contains(channels, 'email') THEN 1 ELSE 0 END AS INTEGER) AS email,
         CAST(CASE WHEN list_contains(channels, 'mobile') THEN 1 ELSE 0 END AS INTEGER) AS mobile,
         CAST(CASE WHEN list_contains(channels, 'web') THEN 1 ELSE 0 END AS INTEGER) AS web,
         CAST(CASE WHEN list_contains(channels, 'social') THEN 1 ELSE 0 END AS INTEGER) AS social
  FROM offer_catalog
)"""

SPLIT_CTES = PARSED_LOG_CTES + """,
buyers AS (SELECT DISTINCT cid FROM parsed WHERE event = 'transaction'),
recipients AS (SELECT DISTINCT cid FROM parsed WHERE event = 'offer received'),
received_offers AS (
  SELECT p.cid, p.time AS received_time, p.offer AS received_offer,
         c.offeridx, c.reward, c.difficulty, c.duration_day, c.offer_type, c.duration_hour,
         c.email, c.mobile, c.web, c.social
  FROM parsed p LEFT JOIN catalog c ON p.offer = c.offerid
  WHERE p.event = 'offer received' AND p.cid IN (SELECT cid FROM buyers)
),
viewed_offers AS (
  SELECT cid, time AS viewed_time, offer AS viewed_offer FROM parsed WHERE event = 'offer viewed'
),
all_transactions AS (
  SELECT cid, time AS transaction_time, amount FROM parsed WHERE event = 'transaction'
),
cohort_transactions AS (
  SELECT * FROM all_transactions WHERE cid IN (SELECT cid FROM recipients)
),
completion_events AS (
  SELECT DISTINCT cid, time AS completed_time, offer AS completed_offer
  FROM parsed WHERE event = 'offer completed'
),
priced_completions AS (
  SELECT c.cid, c.completed_offer, t.transaction_time, t.amount
  FROM completion_events c
  LEFT JOIN all_transactions t ON c.cid = t.cid AND c.completed_time = t.transaction_time
)"""

ATTRIBUTION_CTES = SPLIT_CTES + """,
receipts AS (
  SELECT DISTINCT cid, received_time, received_offer, offeridx, reward, difficulty, duration_day,
         offer_type, duration_hour, email, mobile, web, social
  FROM received_offers WHERE duration_hour IS NOT NULL
),
first_valid_views AS (
  SELECT r.*, min(v.viewed_time) AS viewed_time
  FROM receipts r JOIN viewed_offers v
    ON v.cid = r.cid AND v.viewed_offer = r.received_offer
   AND v.viewed_time >= r.received_time AND v.viewed_time <= r.received_time + r.duration_hour
  GROUP BY ALL
),
informational_candidates AS (
  SELECT f.*, t.transaction_time, t.amount,
         row_number() OVER (PARTITION BY f.cid, f.received_offer, f.received_time
                            ORDER BY t.transaction_time, t.amount DESC) AS rn
  FROM first_valid_views f JOIN cohort_transactions t
    ON t.cid = f.cid
   AND t.transaction_time >= f.received_time AND t.transaction_time <= f.received_time + f.duration_hour
   AND t.transaction_time >= f.viewed_time AND t.amount >= f.difficulty
  WHERE f.offer_type = 'informational'
),
informational_funnel AS (SELECT * EXCLUDE (rn) FROM informational_candidates WHERE rn = 1),
incentive_candidates AS (
  SELECT f.*, p.transaction_time, p.amount,
         row_number() OVER (PARTITION BY f.cid, f.received_offer, f.received_time
                            ORDER BY p.transaction_time, p.amount DESC) AS rn
  FROM first_valid_views f JOIN priced_completions p
    ON p.cid = f.cid AND p.completed_offer = f.received_offer AND p.transaction_time IS NOT NULL
   AND p.transaction_time >= f.received_time AND p.transaction_time <= f.received_time + f.duration_hour
   AND p.transaction_time >= f.viewed_time AND p.amount >= f.difficulty
  WHERE f.offer_type IN ('bogo', 'discount')
),
incentive_funnel AS (SELECT * EXCLUDE (rn) FROM incentive_candidates WHERE rn = 1),
offer_conversions AS (
  SELECT * FROM incentive_funnel UNION ALL SELECT * FROM informational_funnel
),
purchases AS (SELECT DISTINCT cid, transaction_time, amount FROM cohort_transactions),
ranked_claims AS (
  SELECT *, row_number() OVER (PARTITION BY cid, transaction_time, amount
                               ORDER BY reward DESC, received_time, received_offer) AS rn
  FROM offer_conversions
),
purchase_attribution AS (
  SELECT p.cid, p.transaction_time, p.amount, w.received_time, w.received_offer, w.viewed_time,
         w.offeridx, w.reward, w.difficulty, w.duration_day, w.offer_type, w.duration_hour,
         w.email, w.mobile, w.web, w.social,
         CAST(CASE WHEN w.cid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_offer
  FROM purchases p
  LEFT JOIN (SELECT * FROM ranked_claims WHERE rn = 1) w
    ON p.cid = w.cid AND p.transaction_time = w.transaction_time AND p.amount = w.amount
),
offer_responses AS (
  SELECT cid, received_time, received_offer, viewed_time, transaction_time, amount,
         CAST(1 AS INTEGER) AS is_response
  FROM purchase_attribution WHERE is_offer = 1
),
attribute_responses AS (
  SELECT r.*, s.viewed_time, s.transaction_time, s.amount,
         CAST(coalesce(s.is_response, 0) AS INTEGER) AS is_response
  FROM received_offers r
  LEFT JOIN offer_responses s
    ON r.cid = s.cid AND r.received_time = s.received_time AND r.received_offer = s.received_offer
)"""


def with_ctes(ctes: str, final_select: str) -> str:
    """A full statement: ``WITH <ctes> <final_select>``."""
    return "WITH " + ctes.strip() + "\n" + final_select.strip()
