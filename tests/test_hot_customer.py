"""A made-up log where one customer holds a third of all rows, with odd rows,
checked against the plain SQL statement of each result."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from offerlens.plans import attribution_queries as aq
from offerlens.plans import customer_queries as cq
from offerlens.plans import report_queries as rq
from offerlens.plans import split_queries as xq
from offerlens.sources.schemas import CUSTOMER_PROFILE_SCHEMA, OFFER_EVENTS_SCHEMA
from offerlens.sources.readers import read_offer_catalog
from tests.oracle import duck, same_rows

START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def _log(rng, offers):
    rows = []

    def add(cid, event, hour, value):
        rows.append((cid, event, hour, json.dumps(value), START + timedelta(hours=hour, seconds=rng.randint(0, 3599))))

    customers = [f"c{i:03d}" for i in range(60)]
    for hour in range(0, 400, 24):
        for cid in ["hot"] + rng.sample(customers, 20):
            offer = rng.choice(offers + ["retired"])
            add(cid, "offer received", hour, {"offer id": offer})
            if rng.random() < 0.7:
                add(cid, "offer viewed", hour + rng.randint(0, 100), {"offer id": offer})
    for _ in range(1500):
        cid = "hot" if rng.random() < 0.45 else rng.choice(customers)
        hour = rng.randint(0, 420)
        amount = round(rng.uniform(0, 30), 2)
        add(cid, "transaction", hour, {"amount": amount})
        if rng.random() < 0.3:
            add(cid, "transaction", hour, {"amount": round(rng.uniform(0, 30), 2)})
        if rng.random() < 0.4:
            add(cid, "offer completed", hour, {"offer_id": rng.choice(offers), "reward": 5})
    # Odd rows: null keys, other spellings, string and missing amounts, a null offer id, copies.
    add(None, "transaction", 5, {"amount": 3})
    rows.append(("c001", "transaction", None, '{"amount": 3}', START))
    add("c001", "Offer Received", 5, {"offer id": offers[0]})
    add("c002", "transaction ", 7, {"amount": 3})
    add("c003", "transaction", 9, {"amount": "4.50"})
    add("c003", "transaction", 9, {})
    add("hot", "offer viewed", 30, {"offer id": None, "offer_id": offers[1]})
    rows.extend(rows[:40])
    return rows


@pytest.fixture(scope="module")
def hot_dir(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hot")
    catalog = read_offer_catalog(spark, f"{data_root}/odd/offer_catalog.parquet")
    offers = sorted(r["id"] for r in catalog.select("id").collect())
    catalog.write.parquet(f"{folder}/offer_catalog.parquet")
    rng = random.Random(7)
    spark.createDataFrame(_log(rng, offers), OFFER_EVENTS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/offer_events.parquet")
    profiles = [(f"c{i:03d}", rng.choice(["F", "M", "O"]), rng.randint(18, 118), 50000.0, 20170101)
                for i in range(60)] + [("hot", None, 118, None, 20150101)]
    spark.createDataFrame(profiles, CUSTOMER_PROFILE_SCHEMA).write.parquet(f"{folder}/customer_profile.parquet")
    return str(folder)


CASES = [
    (xq.priced_completions, xq.PRICED_COMPLETIONS_SQL),
    (aq.first_valid_views, aq.FIRST_VALID_VIEWS_SQL),
    (aq.offer_conversions, aq.OFFER_CONVERSIONS_SQL),
    (aq.purchase_attribution, aq.PURCHASE_ATTRIBUTION_SQL),
    (aq.attribute_responses, aq.ATTRIBUTE_RESPONSES_SQL),
    (aq.unviewed_completions, aq.UNVIEWED_COMPLETIONS_SQL),
    (cq.customer_stats, cq.CUSTOMER_STATS_SQL),
    (rq.overlapping_receipts, rq.OVERLAPPING_RECEIPTS_SQL),
    (rq.spend_in_offer_window, rq.SPEND_IN_OFFER_WINDOW_SQL),
    (rq.purchase_gaps, rq.PURCHASE_GAPS_SQL),
    (rq.heavy_accounts, rq.HEAVY_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hot_customer_matches_sql(spark, hot_dir, query, sql):
    got = query(spark, hot_dir).toPandas()
    ok, why = same_rows(got, duck(hot_dir).execute(sql).df())
    assert ok, why


def test_hot_customer_holds_a_third(spark, hot_dir):
    rows = spark.read.parquet(f"{hot_dir}/offer_events.parquet")
    share = rows.where("person = 'hot'").count() / rows.count()
    assert share > 0.3


def test_spending_is_added_up_before_a_busy_customer_meets_in_one_task(spark):
    from pyspark.sql import functions as F

    from offerlens.operators.timeline import by_customer

    rows = spark.range(1000).select(F.lit("shared").alias("cid"), (F.col("id") % 5).alias("time"), F.col("id").alias("amount"))
    got = {tuple(r) for r in by_customer(rows, merge={"amount": F.sum}).select("cid", "time", "amount", "copies").collect()}
    assert got == {("shared", t, sum(range(t, 1000, 5)), 200) for t in range(5)}
