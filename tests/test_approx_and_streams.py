"""Queries without a SQL statement, against brute force on the odd tables."""

import math

from pyspark.sql import functions as F
from offerlens.plans import inputs
from offerlens.plans import report_queries as rq
from offerlens.plans.attribution_queries import attribution_tables
from offerlens.plans.customer_queries import customer_features_frame


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/odd"
    got = {(r["offer"], r["day"]): r["approx_customers"]
           for r in rq.approx_distinct_customers_by_offer_day(spark, d).collect()}
    exact = inputs.parsed_log(spark, d).where("event = 'offer received'").groupBy(
        "offer", F.floor(F.col("time") / 24).cast("bigint").alias("day")).agg(F.count_distinct("cid").alias("n"))
    exact = {(r["offer"], r["day"]): r["n"] for r in exact.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert 0.95 * n <= got[k] <= 1.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    first = values.index(v) + 1
    last = n - values[::-1].index(v)
    lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
    return first <= hi and last >= lo


def test_spend_quantiles_rank_within_one_percent(spark, data_root):
    d = f"{data_root}/odd"
    got = rq.approx_spend_quantiles_by_gender(spark, d).collect()
    feats = customer_features_frame(spark, d).where("gender IS NOT NULL AND amount_tr_sum IS NOT NULL")
    per = {}
    for r in feats.select("gender", "amount_tr_sum").collect():
        per.setdefault(r["gender"], []).append(r["amount_tr_sum"])
    assert {(r["gender"], r["q"]) for r in got} == {(g, q) for g in per for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
    for r in got:
        assert _rank_ok(per[r["gender"]], r["q"], r["value"])


def test_amount_quantiles_rank_within_one_percent(spark, data_root):
    d = f"{data_root}/odd"
    got = rq.approx_amount_quantiles_by_offer_type(spark, d).collect()
    offers = inputs.offers(spark, d).select(F.col("offerid").alias("received_offer"), "offer_type")
    rows = attribution_tables(spark, d).response.join(offers, "received_offer").select("offer_type", "amount")
    per = {}
    for r in rows.collect():
        per.setdefault(r["offer_type"], []).append(r["amount"])
    for r in got:
        assert _rank_ok(per[r["offer_type"]], r["q"], r["value"])
