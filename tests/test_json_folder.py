"""Named queries over a folder of JSON Lines files, and over an empty log."""

import json

from offerlens.plans.attribution_queries import response_rate_by_offer_type
from offerlens.plans.split_queries import received_offers
from offerlens.sources.schemas import OFFER_EVENTS_SCHEMA
from tests.builders import catalog_df


def test_queries_read_json_lines(spark, tmp_path):
    # Made-up events; fields come in any order and logged_at may be missing.
    events = [{"event": "offer received", "person": "p", "time": 0, "value": {"offer id": "B1"}}, {"time": 1, "value": {"offer id": "B1"}, "event": "offer viewed", "person": "p"},
              {"event": "offer completed", "person": "p", "time": 2, "value": {"offer_id": "B1", "reward": 10}}, {"event": "transaction", "person": "p", "time": 2, "value": {"amount": 30.5}},
              {"event": "offer received", "person": "p", "time": 9, "value": None}]
    (tmp_path / "offer_events.json").write_text("\n".join(map(json.dumps, events)))
    catalog_df(spark).write.json(f"{tmp_path}/offer_catalog.json")
    found = {r["offer_type"]: (r["received"], r["responded"]) for r in response_rate_by_offer_type(spark, str(tmp_path)).collect()}
    assert found == {"bogo": (1, 1), None: (1, 0)}


def test_an_empty_log_gives_empty_results(spark, tmp_path):
    catalog_df(spark).write.parquet(f"{tmp_path}/offer_catalog.parquet")
    spark.createDataFrame([], OFFER_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/offer_events.parquet")
    assert received_offers(spark, str(tmp_path)).count() == response_rate_by_offer_type(spark, str(tmp_path)).count() == 0
