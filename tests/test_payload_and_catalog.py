import pytest
from pyspark.sql import functions as F

from offerlens.functions.payload import amount_from_payload, offer_from_payload, payload_map
from offerlens.operators.catalog import DuplicateOfferError, check_catalog, prepare_offers
from offerlens.operators.events import parse_event_log, quarantine_events
from offerlens.sources.schemas import OFFER_EVENTS_SCHEMA
from tests.builders import catalog_df


@pytest.mark.parametrize(
    "value, offer, amount",
    [
        ('{"offer id": "a"}', "a", None),
        ('{"offer_id": "b", "x": 2}', "b", None),
        ('{"amount": 0.83}', None, 0.83),
        ('{"offer id": null, "offer_id": "z"}', None, None),
        ("{}", None, None),
        ('{"amount": "12.50"}', None, 12.5),
        ('{"amount": "abc"}', None, None),
        ("not json", None, None),
        ('{"amount": 5} junk', None, None),
        ('{"offer id": "a"}, {"amount": 5}', None, None),
        ("{'amount': 5}", None, None),
        ('{"amount": "NaN"}', None, None),
        ('{"amount": "-Infinity"}', None, None),
        ('{"amount": "1.5d"}', None, None),
        ('{"amount": " 1.5e1 "}', None, 15.0),
        (' {"amount": -.5e-1} ', None, None),
        ('{"amount": true}', None, None),
        ('{"amount": 7, "trace": "' + "x" * 4000 + '"}', None, 7.0),
    ],
)
def test_payload_parsing(spark, value, offer, amount):
    df = spark.createDataFrame([(value,)], "value string")
    m = payload_map(F.col("value"))
    row = df.select(offer_from_payload(m).alias("o"), amount_from_payload(m).alias("a")).first()
    assert row["o"] == offer
    assert row["a"] == amount


def test_cleaned_catalog(spark):
    rows = {r["offerid"]: r for r in prepare_offers(catalog_df(spark)).collect()}
    assert [rows[k]["offeridx"] for k in ["B1", "D1", "D2", "I1"]] == [0, 1, 2, 3]
    assert [rows[k]["duration_hour"] for k in ["B1", "D1", "D2", "I1"]] == [48, 72, 72, 24]
    assert (rows["B1"]["email"], rows["B1"]["mobile"], rows["B1"]["web"], rows["B1"]["social"]) == (1, 1, 0, 1)
    assert (rows["D2"]["web"], rows["D2"]["social"]) == (1, 1)


def test_channel_names_compared_exactly(spark):
    # Made-up offers with odd channel spellings and empty or missing lists.
    df = spark.createDataFrame(
        [("X1", "bogo", 1, 1, 1.0, ["Email", " web"]), ("X2", "bogo", 1, 1, 1.0, []),
         ("X3", "bogo", 1, 1, 1.0, None)],
        catalog_df(spark).schema,
    )
    for r in prepare_offers(df).collect():
        assert (r["email"], r["mobile"], r["web"], r["social"]) == (0, 0, 0, 0)


def test_duplicate_offer_rejected(spark):
    rows = [("B1", "bogo", 10, 10, 2.0, ["email"]), ("B1", "bogo", 10, 10, 2.0, ["email"])]
    with pytest.raises(DuplicateOfferError):
        check_catalog(spark.createDataFrame(rows, catalog_df(spark).schema))


def test_parse_and_quarantine_split_the_log(spark):
    import datetime as dt

    t = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    # Made-up raw rows, one per rejection reason plus kept rows and a copy.
    rows = [
        ("a", "transaction", 1, '{"amount": 3}', t),
        ("a", "transaction", 1, '{"amount": 3}', t),
        (None, "transaction", 1, '{"amount": 3}', t),
        ("b", "transaction", None, '{"amount": 3}', t),
        ("b", "Offer Received", 1, '{"offer id": "x"}', t),
        ("b", "transaction ", 1, '{"amount": 3}', t),
        ("b", "transaction", 2, "{}", t),
        ("b", "transaction", 2, '{"amount": "1.5"}', t),
        ("b", "offer viewed", 2, '{"offer id": null, "offer_id": "q"}', t),
    ]
    raw = spark.createDataFrame(rows, OFFER_EVENTS_SCHEMA)
    kept = parse_event_log(raw).collect()
    bad = quarantine_events(raw).collect()
    assert len(kept) + len(bad) == len(rows)
    assert sorted(r["reason"] for r in bad) == ["no_amount", "null_person", "null_time", "unknown_event",
                                                "unknown_event"]
    assert sum(1 for r in kept if r["cid"] == "a") == 2
    viewed = [r for r in kept if r["event"] == "offer viewed"]
    assert viewed[0]["offer"] is None
    assert sorted(r["amount"] for r in kept if r["event"] == "transaction") == [1.5, 3.0, 3.0]


def test_large_catalog_ordinal_is_distributed(spark):
    from offerlens.operators import catalog as cat

    rows = [(f"id{i:05d}", "bogo", 1, 1, 1.0, ["web"]) for i in range(300)]
    df = spark.createDataFrame(rows, catalog_df(spark).schema).repartition(5)
    small = {r["offerid"]: r["offeridx"] for r in prepare_offers(df).collect()}
    saved = cat.MAX_BROADCAST_OFFERS
    try:
        cat.MAX_BROADCAST_OFFERS = 10
        large = {r["offerid"]: r["offeridx"] for r in prepare_offers(df, rows=300).collect()}
    finally:
        cat.MAX_BROADCAST_OFFERS = saved
    assert small == large == {f"id{i:05d}": i for i in range(300)}
