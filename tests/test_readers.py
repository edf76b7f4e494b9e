"""JSON Lines round trips through the declared-schema readers."""

import json

from pyspark.sql import functions as F

from offerlens.operators.catalog import prepare_offers
from offerlens.operators.customers import prepare_customers
from offerlens.operators.events import parse_event_log
from offerlens.sources.readers import (
    read_customer_profiles,
    read_event_log,
    read_offer_catalog,
)


def _write_lines(path, rows):
    path.write_text("\n".join(json.dumps(r) for r in rows) + "\n")


def test_event_log_json_with_embedded_payload(spark, tmp_path):
    # Made-up export lines: the payload is an embedded object, as in raw exports.
    rows = [
        {"person": "a", "event": "offer received", "time": 0, "value": {"offer id": "o1"},
         "logged_at": "2025-09-01T00:00:05Z"},
        {"person": "a", "event": "offer viewed", "time": 1, "value": {"offer id": None, "offer_id": "o9"},
         "logged_at": "2025-09-01T01:00:05Z"},
        {"person": "a", "event": "transaction", "time": 2, "value": {"amount": 12.5},
         "logged_at": "2025-09-01T02:00:05Z"},
        {"person": "b", "event": "transaction", "time": 3, "value": {"amount": "7.25", "trace": "x" * 500},
         "logged_at": "2025-09-01T03:00:05Z"},
        {"person": "b", "event": "offer completed", "time": 3, "value": {"offer_id": "o1", "reward": 2},
         "logged_at": "2025-09-01T03:00:06Z"},
    ]
    path = tmp_path / "events.json"
    _write_lines(path, rows)
    parsed = parse_event_log(read_event_log(spark, str(path), fmt="json")).orderBy("cid", "time").collect()
    assert [(r["cid"], r["event"], r["offer"], r["amount"]) for r in parsed] == [
        ("a", "offer received", "o1", None),
        ("a", "offer viewed", None, None),
        ("a", "transaction", None, 12.5),
        ("b", "transaction", None, 7.25),
        ("b", "offer completed", "o1", None),
    ]


def test_catalog_and_profile_json_match_parquet(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    catalog = read_offer_catalog(spark, f"{src}/offer_catalog.parquet")
    catalog.write.json(str(tmp_path / "catalog"))
    back = read_offer_catalog(spark, str(tmp_path / "catalog"), fmt="json")
    assert prepare_offers(back).exceptAll(prepare_offers(catalog)).count() == 0
    profiles = read_customer_profiles(spark, f"{src}/customer_profile.parquet")
    profiles.write.json(str(tmp_path / "profiles"))
    back = read_customer_profiles(spark, str(tmp_path / "profiles"), fmt="json")
    assert prepare_customers(back).exceptAll(prepare_customers(profiles)).count() == 0
    assert back.count() == profiles.count()


def test_event_log_parquet_round_trip(spark, data_root, tmp_path):
    raw = read_event_log(spark, f"{data_root}/odd/offer_events.parquet")
    raw.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "log"))
    back = read_event_log(spark, str(tmp_path / "log"), fmt="json")
    a = parse_event_log(raw).withColumn("logged_at", F.col("logged_at").cast("string"))
    b = parse_event_log(back).withColumn("logged_at", F.col("logged_at").cast("string"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
