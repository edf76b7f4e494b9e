"""Laws the attribution obeys on the real tables."""

import pytest
from pyspark.sql import functions as F

from offerlens.operators import attribution as attr
from offerlens.operators import distributions as dist
from offerlens.operators import events as ev
from offerlens.plans import inputs
from offerlens.plans.customer_queries import customer_features_frame


@pytest.fixture(scope="module")
def odd(spark, data_root):
    data_dir = f"{data_root}/odd"
    parsed = inputs.parsed_log(spark, data_dir)
    offers = inputs.offers(spark, data_dir)
    return data_dir, parsed, offers, attr.attribute_responses(parsed, offers)


def test_every_receipt_is_flagged_once(odd):
    _, parsed, offers, t = odd
    assert t.received_response.count() == ev.received_offers(parsed, offers).count()


def test_purchase_key_is_unique(odd):
    _, _, _, t = odd
    key = ["cid", "transaction_time", "amount"]
    assert t.transaction_response.groupBy(*key).count().where("count > 1").count() == 0


def test_responses_respect_the_window(odd):
    _, _, offers, t = odd
    resp = t.response.join(offers.select(F.col("offerid").alias("received_offer"), "duration_hour"), "received_offer")
    bad = resp.where(
        ~((F.col("received_time") <= F.col("viewed_time")) & (F.col("viewed_time") <= F.col("transaction_time"))
          & (F.col("transaction_time") <= F.col("received_time") + F.col("duration_hour")))
    )
    assert bad.count() == 0
    assert t.response.groupBy("cid", "received_time", "received_offer").count().where("count > 1").count() == 0


def test_histogram_counts_sum_to_values(spark, odd):
    data_dir = odd[0]
    features = customer_features_frame(spark, data_dir)
    hist = dist.profile_distributions(features).groupBy("column", "hue").agg(F.sum("count").alias("binned"))
    means = dist.grouped_means(features).select("column", "hue", "n")
    diff = hist.join(means, ["column", "hue"], "full").where(
        F.col("n").isNull() | F.col("binned").isNull() | (F.col("binned") != F.col("n")))
    assert diff.count() == 0


def test_result_independent_of_partitioning(spark, odd):
    _, parsed, offers, t = odd
    other = attr.attribute_responses(parsed.repartition(13, "time"), offers)
    cols = ["cid", "received_time", "received_offer", "viewed_time", "transaction_time", "amount", "is_response"]
    a = t.received_response.select(*cols)
    b = other.received_response.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
