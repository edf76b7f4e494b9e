"""Reports over the parsed log, the attribution and the customer features.

Each report is one or two aggregations.  Per-customer counts are grouped by
customer with map-side combining; rates come from sums and counts of the same
pass; windows partition by keys that a single busy account cannot dominate
(or by customer only after the account's rows were reduced to a bounded
number, such as its distinct purchase hours).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.flags import CHANNELS
from offerlens.functions.money import MONEY_TYPE, money_sum
from offerlens.functions.payload import (
    payload_has_null_value,
    payload_key_set,
    payload_map,
    reward_from_payload,
)
from offerlens.operators import events as ev
from offerlens.operators.intervals import DEFAULT_BUCKET_HOURS
from offerlens.operators.timeline import by_customer, catalog_values, for_value

HOURS_PER_DAY = 24
# The experiment's clock starts at this UTC instant; event ``time`` counts hours from it.
TEST_START_UTC = "2025-09-01 00:00:00"


def rate(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def day_of(hours: F.Column) -> F.Column:
    return F.floor(hours / HOURS_PER_DAY).cast("bigint")


# ---------------------------------------------------------------- parsed-log reports

def daily_event_counts(parsed: DataFrame) -> DataFrame:
    """Events, distinct customers and amount per experiment day and event type."""
    return parsed.groupBy(day_of(F.col("time")).alias("day"), "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("cid").alias("customers"),
        money_sum(F.col("amount")).alias("amount_sum"),
    )


def late_event_report(parsed: DataFrame, test_start_utc: str = TEST_START_UTC) -> DataFrame:
    """Events per event type and lateness band, with the largest delay.

    The delay is computed on microseconds since the epoch, so it does not
    depend on the session time zone.
    """
    start_us = F.unix_micros(F.to_timestamp(F.lit(test_start_utc + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    hour_us = F.lit(3_600_000_000)
    event_us = start_us + F.col("time") * hour_us
    delay = F.floor((F.unix_micros("logged_at") - event_us) / hour_us).cast("bigint")
    band = (
        F.when(delay < 1, "on_time").when(delay < 24, "hours").when(delay < 168, "days").otherwise("week_plus")
    )
    return parsed.select("event", delay.alias("delay"), band.alias("band")).groupBy("event", "band").agg(
        F.count(F.lit(1)).alias("events"), F.max("delay").alias("max_delay_hours")
    )


def per_customer_activity(parsed: DataFrame) -> DataFrame:
    """Per customer: events, purchases, receipts, views, completions and spend."""
    return parsed.groupBy("cid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == ev.TRANSACTION).alias("purchases"),
        F.count_if(F.col("event") == ev.RECEIVED).alias("receipts"),
        F.count_if(F.col("event") == ev.VIEWED).alias("views"),
        F.count_if(F.col("event") == ev.COMPLETED).alias("completions"),
        F.coalesce(money_sum(F.when(F.col("event") == ev.TRANSACTION, F.col("amount"))), F.lit(0.0)).alias("spend"),
    )


def heavy_accounts(parsed: DataFrame, factor: float = 50.0) -> DataFrame:
    """Customers with more than ``factor`` times the lower median of events per customer.

    The median is an exact ``percentile_disc`` over per-customer counts; its
    aggregation buffer holds one entry per distinct count value, not per
    customer.  The median and the total come back to the driver as two numbers.
    """
    activity = per_customer_activity(parsed)
    # Two numbers: the median per-customer count and the total row count.
    totals = activity.agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY events)").alias("median"),
        F.sum("events").alias("all"),
    ).first()
    if totals["all"] is None:
        return activity.select("cid", "events", "purchases", "receipts", "spend",
                               F.lit(None).cast("double").alias("share")).limit(0)
    return activity.where(F.col("events") > F.lit(factor * float(totals["median"]))).select(
        "cid", "events", "purchases", "receipts", "spend",
        (F.col("events") / F.lit(float(totals["all"]))).alias("share"),
    )


def non_cohort_activity(parsed: DataFrame) -> DataFrame:
    """Purchases of customers never offered anything, and receipts of customers who never bought."""
    activity = per_customer_activity(parsed)
    outside = activity.agg(
        F.sum(F.when(F.col("receipts") == 0, F.col("purchases"))).alias("p_rows"),
        F.count_if((F.col("receipts") == 0) & (F.col("purchases") > 0)).alias("p_customers"),
        F.sum(F.when((F.col("receipts") == 0) & (F.col("purchases") > 0), F.col("spend"))).alias("p_amount"),
        F.sum(F.when(F.col("purchases") == 0, F.col("receipts"))).alias("r_rows"),
        F.count_if((F.col("purchases") == 0) & (F.col("receipts") > 0)).alias("r_customers"),
    )
    return outside.select(F.explode(F.array(
        F.struct(F.lit("purchases_without_receipts").alias("kind"),
                 F.coalesce(F.col("p_rows"), F.lit(0)).cast("bigint").alias("rows"),
                 F.col("p_customers").cast("bigint").alias("customers"),
                 F.coalesce(F.col("p_amount"), F.lit(0.0)).alias("amount_sum")),
        F.struct(F.lit("receipts_without_purchases").alias("kind"),
                 F.coalesce(F.col("r_rows"), F.lit(0)).cast("bigint").alias("rows"),
                 F.col("r_customers").cast("bigint").alias("customers"),
                 F.lit(None).cast("double").alias("amount_sum")),
    )).alias("r")).select("r.*")


def customers_without_profile(parsed: DataFrame, raw_profiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers with no usable profile: absent, or filtered by the age rule."""
    activity = per_customer_activity(parsed)
    clean = customers.select("cid").distinct()
    known = raw_profiles.where(F.col("id").isNotNull()).select(F.col("id").alias("cid")).distinct() \
        .withColumn("_known", F.lit(True))
    missing = activity.join(clean, "cid", "left_anti").join(known, "cid", "left")
    return missing.select(
        "cid",
        F.when(F.col("_known"), F.lit("filtered")).otherwise(F.lit("no_profile")).alias("reason"),
        "events", "purchases", "spend",
    )


def unknown_offer_events(parsed: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Offer events naming no offer or one missing from the catalog."""
    offer_events = parsed.where(F.col("event").isin(ev.RECEIVED, ev.VIEWED, ev.COMPLETED))
    unknown = offer_events.join(catalog_ids, offer_events["offer"] == catalog_ids["id"], "left_anti")
    return unknown.groupBy("offer", "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("cid").alias("customers"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )


def completion_reward_check(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Completions per offer whose payload reward disagrees with the catalog.

    Completions are first counted per (offer, reported reward), map-side, so the
    join with the catalog meets a handful of rows per offer whatever the size of
    the log, and the join strategy is left to adaptive execution's measured sizes.
    """
    staged = ev.with_parsed_payload(raw).where(F.col("reason").isNull() & (F.col("event") == ev.COMPLETED))
    done = staged.groupBy(
        "offer", reward_from_payload(payload_map(F.col("value"))).alias("payload_reward"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    cat = catalog.select(F.col("id").alias("_id"), F.col("reward").alias("catalog_reward"))
    joined = done.join(cat, done["offer"] == cat["_id"], "left")
    bad = F.col("_id").isNull() | F.col("payload_reward").isNull() | (F.col("payload_reward") != F.col("catalog_reward"))
    return joined.groupBy("offer").agg(
        F.sum("_n").cast("bigint").alias("completions"),
        F.max("catalog_reward").alias("catalog_reward"),
        F.sum(F.when(bad, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("mismatched"),
    )


def duplicate_event_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, with their copy count (NULLs compare equal)."""
    return raw.groupBy(*ev.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def payload_key_variants(raw: DataFrame) -> DataFrame:
    """Rows per event spelling and payload key set, and how many carry a JSON null."""
    m = payload_map(F.col("value"))
    return raw.select("event", payload_key_set(m).alias("keys"), payload_has_null_value(m).alias("_null")) \
        .groupBy("event", "keys").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_null").alias("null_values"))


def purchase_gaps(hours: DataFrame) -> DataFrame:
    """Per customer: purchases, distinct purchase hours, first and last hour, mean and largest gap.

    ``hours`` has the distinct hours (cid, transaction_time) in which a customer
    bought, with the number of purchases as ``copies``: at most one row per hour
    of the test for any customer.
    """
    w = Window.partitionBy("cid").orderBy("transaction_time")
    gaps = hours.withColumn("_gap", F.col("transaction_time") - F.lag("transaction_time").over(w))
    per = gaps.groupBy("cid").agg(
        F.sum("copies").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("distinct_hours"),
        F.min("transaction_time").alias("first_hour"),
        F.max("transaction_time").alias("last_hour"),
        F.max("_gap").alias("max_gap_hours"),
    )
    return per.select(
        "cid", "purchases", "distinct_hours", "first_hour", "last_hour",
        F.when(F.col("distinct_hours") > 1,
               (F.col("last_hour") - F.col("first_hour")) / (F.col("distinct_hours") - 1)).alias("mean_gap_hours"),
        F.when(F.col("distinct_hours") > 1, F.col("max_gap_hours")).alias("max_gap_hours"),
    )


# ---------------------------------------------------------------- receipt reports

def response_rate_by_wave(flagged: DataFrame) -> DataFrame:
    """Receipts, responses, rate and distinct customers per send hour and offer type."""
    return flagged.groupBy("received_time", "offer_type").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum("is_response").cast("bigint").alias("responded"),
        F.count_distinct("cid").alias("customers"),
    ).select("received_time", "offer_type", "received", "responded", rate("responded", "received").alias(
        "response_rate"), "customers")


def response_rate_by_channel(flagged: DataFrame) -> DataFrame:
    """Receipts and responses of offers listing each channel (known offers only)."""
    known = flagged.where(F.col("offeridx").isNotNull())
    totals = known.agg(*[
        agg for c in CHANNELS for agg in (
            F.count_if(F.col(c) == 1).alias(f"{c}_received"),
            F.count_if((F.col(c) == 1) & (F.col("is_response") == 1)).alias(f"{c}_responded"),
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_received").alias("received"),
                 F.col(f"{c}_responded").alias("responded")) for c in CHANNELS
    ])
    return totals.select(F.explode(rows).alias("r")).select(
        "r.channel", "r.received", "r.responded", rate("r.responded", "r.received").alias("response_rate")
    )


def response_rate_by_demographic(flagged: DataFrame, customers: DataFrame) -> DataFrame:
    """Response rate per offer type and demographic band, over customers with a clean profile."""
    joined = flagged.join(customers.select("cid", "gender", "age_range", "income_range"), "cid", "inner")
    return joined.groupBy("offer_type", "gender", "age_range", "income_range").agg(
        F.count(F.lit(1)).alias("received"), F.sum("is_response").cast("bigint").alias("responded"),
    ).withColumn("response_rate", rate("responded", "received"))


def response_rollup_by_offer(flagged: DataFrame) -> DataFrame:
    """Receipts and responses per offer, per offer type, and in total (a rollup)."""
    rolled = flagged.rollup("offer_type", "received_offer").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("receipts"),
        F.sum("is_response").cast("bigint").alias("responses"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "offer_type", "received_offer", "receipts", "responses",
                         rate("responses", "receipts").alias("response_rate"))


def response_cube_type_gender(flagged: DataFrame, customers: DataFrame) -> DataFrame:
    """Response rate for every combination of offer type and gender (a cube)."""
    joined = flagged.join(customers.select("cid", "gender"), "cid", "inner")
    cubed = joined.cube("offer_type", "gender").agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("receipts"),
        F.sum("is_response").cast("bigint").alias("responses"),
    )
    return cubed.select(F.col("grouping").cast("int"), "offer_type", "gender", "receipts", "responses",
                        rate("responses", "receipts").alias("response_rate"))


def repeat_receipts(received: DataFrame) -> DataFrame:
    """Customers who received the same offer at two or more distinct hours.

    Distinct receipt hours per (customer, offer) are bounded by the test's
    length, so the window over them stays small even for a busy account.
    """
    distinct = received.where(F.col("offeridx").isNotNull()).select(
        "cid", "received_offer", "received_time", "duration_hour").distinct()
    w = Window.partitionBy("cid", "received_offer").orderBy("received_time")
    gaps = distinct.withColumn("_gap", F.col("received_time") - F.lag("received_time").over(w))
    per = gaps.groupBy("cid", "received_offer").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min("received_time").alias("first_time"),
        F.max("received_time").alias("last_time"),
        F.max(F.when(F.col("_gap") <= F.col("duration_hour"), 1).otherwise(0)).alias("overlapping"),
    )
    return per.where(F.col("receipts") >= 2).select(
        "cid", "received_offer", "receipts", "first_time", "last_time", F.col("overlapping").cast("int"))


def receipt_pivot_by_offer(received: DataFrame, n_offers: int = 12) -> DataFrame:
    """Receipts per customer and catalog ordinal (offer_0 ...), unknown offers, and total."""
    return received.groupBy("cid").agg(
        *[F.count_if(F.col("offeridx") == i).alias(f"offer_{i}") for i in range(n_offers)],
        F.count_if(F.col("offeridx").isNull()).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )


def overlapping_receipts(received: DataFrame) -> DataFrame:
    """Per distinct receipt of a known offer: how many other receipts of the
    customer were valid at the same time, and their largest reward.

    Both sides are exploded over the ten-day buckets their windows cover and
    joined on (customer, bucket).  Two windows that overlap share the bucket
    holding the later of their starts; each pair is counted only there, so no
    pair is counted twice and no customer's receipts are all paired up.
    """
    receipts = received.where(F.col("duration_hour").isNotNull()).select(
        "cid", "received_time", "received_offer", "reward",
        (F.col("received_time") + F.col("duration_hour")).alias("_end"),
    ).distinct()
    b = F.lit(DEFAULT_BUCKET_HOURS)
    exploded = receipts.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("received_time") / b), F.floor(F.col("_end") / b))))
    a = exploded.alias("a")
    o = exploded.select(
        "cid", "_bucket", F.col("received_time").alias("o_start"), F.col("received_offer").alias("o_offer"),
        F.col("reward").alias("o_reward"), F.col("_end").alias("o_end"),
    ).alias("o")
    pairs = a.join(o, ["cid", "_bucket"]).where(
        (F.col("o_start") <= F.col("_end")) & (F.col("received_time") <= F.col("o_end"))
        & ~((F.col("o_start") == F.col("received_time")) & (F.col("o_offer") == F.col("received_offer")))
        & (F.floor(F.greatest(F.col("o_start"), F.col("received_time")) / b) == F.col("_bucket"))
    )
    counted = pairs.groupBy("cid", "received_time", "received_offer").agg(
        F.count(F.lit(1)).alias("overlaps"), F.max("o_reward").alias("max_concurrent_reward"))
    base = receipts.select("cid", "received_time", "received_offer")
    return base.join(counted, ["cid", "received_time", "received_offer"], "left").select(
        "cid", "received_time", "received_offer",
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"), "max_concurrent_reward",
    )


def spend_in_offer_window(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Per distinct incentive receipt of a customer who purchased: purchases and spend
    inside the validity window and in an equally long window just before it.

    The log is shuffled once, by customer.  What a customer spent in a window is
    the difference of their running totals at its two ends, so a receipt asks
    for three totals, however long its window and however busy the customer.
    """
    received = F.col("event") == ev.RECEIVED
    rows = by_customer(log.where(F.col("event").isin(ev.RECEIVED, ev.TRANSACTION)).select(
        "cid", "event", "time", F.when(received, F.col("offer")).alias("offer"), F.when(~received, F.col("amount").cast(MONEY_TYPE)).alias("spend")),
        200_000, merge={"spend": F.sum})
    terms = offers.where(F.col("offer_type").isin("bogo", "discount")).select(F.col("offerid").alias("offer"), "offer_type", "duration_hour")
    known = rows.withColumn("_buys", F.max(~received).over(Window.partitionBy("cid"))).where("_buys") \
        .join(terms, "offer", "left").where(~received | F.col("offer_type").isNotNull())
    # Hours are whole, so "before an hour" is "up to the hour before".
    earlier = F.col("time") - 1
    ends = [F.greatest(F.floor(F.col("time") + F.col("duration_hour")), earlier), earlier,
            F.least(F.ceil(F.col("time") - F.col("duration_hour")) - 1, earlier)]
    asked = known.select("*", F.posexplode(F.when(received, F.array(*ends)).otherwise(F.array("time"))).alias("_end", "_hour"))
    so_far = Window.partitionBy("cid").orderBy("_hour")
    total = lambda c: F.coalesce(F.sum(F.when(~received, F.col(c))).over(so_far), F.lit(0))
    totals = asked.withColumns({"_purchases": total("copies"), "_spend": total("spend")}).where(received)
    at = lambda c, end: F.max(F.when(F.col("_end") == end, F.col(c)))
    between = lambda c, last, first: at(c, last) - at(c, first)
    return totals.groupBy("cid", F.col("time").alias("received_time"), F.col("offer").alias("received_offer"), "offer_type").agg(
        between("_purchases", 0, 1).alias("purchases_during"), between("_spend", 0, 1).cast("double").alias("spend_during"),
        between("_purchases", 1, 2).alias("purchases_before"), between("_spend", 1, 2).cast("double").alias("spend_before"))


def view_uplift_by_offer_type(received: DataFrame, views: DataFrame, transactions: DataFrame, offers: DataFrame) -> DataFrame:
    """Purchase rate inside the window for receipts viewed in time versus not viewed.

    Receipts, viewed receipts and purchases are stacked and shuffled once, by
    customer.  Looking back from the end, the earliest purchase so far that
    reaches the offer's difficulty is the next one after the receipt.
    """
    none = lambda kind: F.lit(None).cast(kind)
    receipt = lambda rows, viewed: rows.where(F.col("duration_hour").isNotNull()).select(
        "cid", F.col("received_time").alias("time"), F.col("received_offer").alias("offer"), none("double").alias("amount"), F.lit(viewed).alias("viewed"))
    purchases = transactions.select("cid", F.col("transaction_time").alias("time"), none("string").alias("offer"), "amount", none("int").alias("viewed"))
    rows = by_customer(receipt(received, 0).unionByName(receipt(views, 1)).unionByName(purchases), merge={"amount": F.max})
    onwards = Window.partitionBy("cid").orderBy(F.desc("time"))
    needed = catalog_values(offers, "difficulty")
    nexts = rows.withColumns({f"_reaching_{i}": F.min(F.when(F.col("amount") >= F.lit(d), F.col("time"))).over(onwards) for i, d in enumerate(needed)})
    terms = offers.select(F.col("offerid").alias("offer"), "offer_type", "difficulty", "duration_hour")
    bought = for_value("difficulty", [(d, F.col(f"_reaching_{i}")) for i, d in enumerate(needed)]) <= F.col("time") + F.col("duration_hour")
    flags = nexts.where(F.col("viewed").isNotNull()).join(terms, "offer").groupBy("cid", "offer", "time", "offer_type").agg(
        F.max("viewed").alias("viewed"), F.max(F.when(bought, 1).otherwise(0)).alias("bought"))
    return flags.groupBy("offer_type", "viewed").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("bought").cast("bigint").alias("bought"),
    ).withColumn("buy_rate", rate("bought", "receipts"))


def offer_scorecard(received: DataFrame, views: DataFrame, conversions: DataFrame, responses: DataFrame,
                    offers: DataFrame) -> DataFrame:
    """Per offer: receipts, distinct receipts, timely views, conversions,
    responses, attributed revenue and reward cost."""
    per_receipt = received.groupBy("received_offer", "cid", "received_time").agg(F.count(F.lit(1)).alias("_copies"))
    base = per_receipt.groupBy("received_offer").agg(
        F.sum("_copies").cast("bigint").alias("received"), F.count(F.lit(1)).alias("distinct_receipts"))
    viewed = views.groupBy("received_offer").agg(F.count(F.lit(1)).alias("viewed"))
    converted = conversions.groupBy("received_offer").agg(F.count(F.lit(1)).alias("converted"))
    responded = responses.groupBy("received_offer").agg(
        F.count(F.lit(1)).alias("responded"), money_sum(F.col("amount")).alias("revenue"))
    cat = offers.select(F.col("offerid").alias("received_offer"), "offer_type", "reward")
    joined = (
        base.join(viewed, "received_offer", "left").join(converted, "received_offer", "left")
        .join(responded, "received_offer", "left").join(cat, "received_offer", "left")
    )
    # Receipts without an offer id form their own row; they never match a view,
    # conversion or catalog entry, so their counts stay 0.
    counts = joined.select(
        "received_offer", "offer_type", "received", "distinct_receipts",
        F.coalesce(F.col("viewed"), F.lit(0)).cast("bigint").alias("viewed"),
        F.coalesce(F.col("converted"), F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce(F.col("responded"), F.lit(0)).cast("bigint").alias("responded"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("reward"), F.lit(0)).alias("_reward"),
    )
    return counts.select(
        "received_offer", "offer_type", "received", "distinct_receipts", "viewed", "converted", "responded",
        "revenue", (F.col("responded") * F.col("_reward")).cast("bigint").alias("reward_cost"),
        rate("viewed", "distinct_receipts").alias("view_rate"),
        rate("responded", "distinct_receipts").alias("response_rate"),
    )


def response_latency_by_offer_type(responses: DataFrame, offers: DataFrame) -> DataFrame:
    """Hours from receipt to view and from view to purchase, per offer type."""
    typed = responses.join(offers.select(F.col("offerid").alias("received_offer"), "offer_type"),
                           "received_offer", "left")
    view_h = F.col("viewed_time") - F.col("received_time")
    buy_h = F.col("transaction_time") - F.col("viewed_time")
    return typed.select("offer_type", view_h.alias("v"), buy_h.alias("b")).groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("v").alias("view_hours_mean"), F.max("v").alias("view_hours_max"),
        F.avg("b").alias("buy_hours_mean"), F.max("b").alias("buy_hours_max"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY b)").cast("bigint").alias("buy_hours_median"),
    )


# ---------------------------------------------------------------- purchase and customer reports

def hourly_purchase_totals(attribution: DataFrame) -> DataFrame:
    """Purchases and revenue per hour, and the part credited to offers."""
    return attribution.groupBy("transaction_time").agg(
        F.count(F.lit(1)).alias("purchases"),
        money_sum(F.col("amount")).alias("revenue"),
        F.count_if(F.col("is_offer") == 1).alias("offer_purchases"),
        F.coalesce(money_sum(F.when(F.col("is_offer") == 1, F.col("amount"))), F.lit(0.0)).alias("offer_revenue"),
    )


def reward_liability_by_day(attribution: DataFrame) -> DataFrame:
    """Responses, reward cost and revenue per day of purchase and offer type."""
    credited = attribution.where(F.col("is_offer") == 1)
    return credited.groupBy(day_of(F.col("transaction_time")).alias("day"), "offer_type").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("reward").cast("bigint").alias("reward_total"),
        money_sum(F.col("amount")).alias("revenue"),
    )


def top_customers_by_spend(stats: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total spend (ties by customer id)."""
    order = [F.desc("amount_tr_sum"), F.asc("cid")]
    top = stats.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cid", "amount_tr_sum", "transaction_time_tr_count", "amount_offer_sum",
    )


def spend_by_member_year(features: DataFrame) -> DataFrame:
    """Customers, spend and the share of spend credited to offers per join-year band."""
    return features.groupBy("became_member_year").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("amount_tr_sum")).alias("spend"),
        F.coalesce(money_sum(F.col("amount_offer_sum")), F.lit(0.0)).alias("offer_spend"),
        F.avg("transaction_time_tr_count").alias("mean_purchases"),
    ).select("became_member_year", "customers", "spend", "offer_spend",
             rate("offer_spend", "spend").alias("offer_spend_share"), "mean_purchases")


def responder_spend_comparison(features: DataFrame) -> DataFrame:
    """Spending of customers who responded at least once against those who never did, by gender."""
    responder = F.when(F.col("is_offer_tr_sum") > 0, 1).otherwise(0)
    return features.groupBy("gender", responder.alias("responder")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("amount_tr_sum").alias("mean_spend"),
        F.avg("amount_tr_mean").alias("mean_purchase"),
        F.avg("transaction_time_tr_count").alias("mean_purchases"),
    )


def approx_distinct_customers_by_offer_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recipients per offer and day (HyperLogLog++, ``rsd`` relative error)."""
    receipts = parsed.where(F.col("event") == ev.RECEIVED)
    return receipts.groupBy("offer", day_of(F.col("time")).alias("day")).agg(
        F.approx_count_distinct("cid", rsd).alias("approx_customers"))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles, accuracy: int = 10_000) -> DataFrame:
    """Per group and quantile, an actual value whose rank is within ``1/accuracy`` of the target."""
    qs = list(quantiles)
    per = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_v"))
    return per.select(group, F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                                    F.col("_v").alias("value"))).alias("_z")).select(
        group, F.col("_z.q").alias("q"), F.col("_z.value").cast("double").alias("value"))


def claim_cannibalization(conversions: DataFrame, attribution: DataFrame) -> DataFrame:
    """Conversions that lost their purchase, per (losing offer, winning offer).

    Shows which offers take credit from which: how many conversions of an
    offer lost to another, how many of those lost only on the tie-break
    (equal reward), and the purchase amount involved.
    """
    key = ["cid", "transaction_time", "amount"]
    winners = attribution.where(F.col("is_offer") == 1).select(
        *key, F.col("received_offer").alias("winning_offer"), F.col("received_time").alias("_w_time"),
        F.col("reward").alias("_w_reward"))
    lost = conversions.join(winners, key).where(
        ~((F.col("received_offer") == F.col("winning_offer")) & (F.col("received_time") == F.col("_w_time"))))
    return lost.groupBy(F.col("received_offer").alias("losing_offer"), "winning_offer").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_if(F.col("reward") == F.col("_w_reward")).alias("tied_on_reward"),
        money_sum(F.col("amount")).alias("purchase_amount"),
    )
