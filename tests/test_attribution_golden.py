"""Hand-derived attribution cases: one made-up customer per rule."""

import pytest

from offerlens.functions.ratios import with_preference_ratios
from offerlens.operators import attribution as attr
from offerlens.operators import events as ev
from offerlens.operators.catalog import load_offers
from offerlens.operators.stats import customer_stats
from tests.builders import catalog_df, events_df


@pytest.fixture(scope="module")
def tables(spark):
    parsed = ev.parse_event_log(events_df(spark))
    offers = load_offers(catalog_df(spark))
    split = ev.split_events(parsed, offers)
    result = attr.attribute_responses(parsed, offers)
    return parsed, split, result


def test_row_counts(tables):
    parsed, split, t = tables
    assert parsed.count() == 79
    assert split.received.count() == 21
    assert split.viewed.count() == 21
    assert split.transaction.count() == 24
    assert ev.completion_events(parsed).count() == 10
    assert split.completed.count() == 12
    assert t.received_view.count() == 17
    assert t.received_view_comp.count() == 13
    assert t.transaction_response.count() == 23
    assert t.response.count() == 10
    flagged = t.received_response
    assert flagged.count() == 21
    assert flagged.where("is_response = 1").count() == 11


def test_first_views(tables):
    _, _, t = tables
    views = {(r["cid"], r["received_offer"], r["received_time"]): r["viewed_time"] for r in t.received_view.collect()}
    assert views[("c01", "B1", 0)] == 6
    assert views[("c02", "B1", 0)] == 0
    assert views[("c03", "I1", 0)] == 24
    assert ("c04", "I1", 0) not in views
    assert views[("c05", "B1", 0)] == 12
    assert views[("c07", "I1", 0)] == 2
    assert views[("c10", "D1", 0)] == 12 and views[("c10", "D1", 10)] == 12
    assert ("c15", "ZZ", 0) not in views
    assert views[("c19", "I1", 10)] == 30


def test_responses(tables):
    _, _, t = tables
    got = {(r["cid"], r["received_offer"], r["received_time"]): (r["amount"], r["transaction_time"])
           for r in t.response.collect()}
    assert got == {
        ("c01", "B1", 0): (15.0, 12),
        ("c02", "B1", 0): (10.0, 0),
        ("c03", "I1", 0): (2.0, 24),
        ("c07", "I1", 0): (4.0, 3),
        ("c08", "B1", 0): (20.0, 5),
        ("c09", "D1", 0): (9.0, 2),
        ("c10", "D1", 0): (8.0, 20),
        ("c16", "D1", 0): (11.0, 2),
        ("c17", "I1", 0): (6.0, 2),
        ("c18", "I1", 0): (0.0, 2),
    }


def test_flagged_receipts(tables):
    _, _, t = tables
    rows = t.received_response.collect()
    c17 = [r for r in rows if r["cid"] == "c17"]
    assert [r["is_response"] for r in c17] == [1, 1]
    c05 = [r for r in rows if r["cid"] == "c05"][0]
    assert c05["is_response"] == 0 and c05["viewed_time"] is None
    c15 = [r for r in rows if r["cid"] == "c15"][0]
    assert c15["offer_type"] is None and c15["is_response"] == 0
    assert not [r for r in rows if r["cid"] in ("c12", "c13")]


def test_contested(tables):
    _, _, t = tables
    rows = {r["cid"]: r for r in attr.contested_purchases(t.received_view_comp, t.transaction_response).collect()}
    assert set(rows) == {"c08", "c09", "c10"}
    assert (rows["c09"]["claims"], rows["c09"]["tied_on_reward"], rows["c09"]["winner_offer"]) == (2, 2, "D1")
    assert (rows["c08"]["claims"], rows["c08"]["tied_on_reward"], rows["c08"]["winner_offer"]) == (2, 1, "B1")
    assert rows["c10"]["winner_received_time"] == 0


def test_customer_features(tables):
    _, _, t = tables
    stats = with_preference_ratios(customer_stats(t.transaction_response, t.received_response))
    assert stats.count() == 17
    got = {r["cid"]: r for r in stats.collect()}
    c01 = got["c01"]
    assert (c01["transaction_time_tr_count"], c01["amount_tr_sum"], c01["amount_offer_sum"]) == (2, 20.0, 15.0)
    assert (c01["offer_count_ratio"], c01["offer_amount_ratio"], c01["bogo_offer_ratio"]) == (0.5, 0.75, 1.0)
    assert c01["difficulty_offer_ratio"] == pytest.approx(10 / 15)
    c05 = got["c05"]
    assert c05["offer_count_ratio"] == 0.0
    assert c05["amount_offer_sum"] is None and c05["bogo_offer_sum"] is None and c05["offer_amount_ratio"] is None
    c07 = got["c07"]
    assert c07["offer_amount_ratio"] == pytest.approx(4 / 13) and c07["informational_offer_ratio"] == 1.0
    c11 = got["c11"]
    assert c11["transaction_time_tr_count"] == 1 and c11["amount_tr_sum"] == 3.0
    c17 = got["c17"]
    assert (c17["amount_offer_sum"], c17["offer_amount_ratio"], c17["informational_offer_ratio"]) == (12.0, 2.0, 2.0)
    c18 = got["c18"]
    assert (c18["amount_offer_sum"], c18["offer_count_ratio"], c18["offer_amount_ratio"]) == (0.0, 1.0, None)
    assert c18["difficulty_offer_ratio"] is None


def test_same_result_for_any_partitioning(spark, tables):
    parsed, _, t = tables
    offers = load_offers(catalog_df(spark))
    shuffled = parsed.repartition(7).orderBy("amount")
    other = attr.attribute_responses(shuffled, offers)
    key = ["cid", "received_time", "received_offer", "is_response", "transaction_time", "amount"]
    assert sorted(map(tuple, other.received_response.select(*key).collect()), key=repr) == sorted(
        map(tuple, t.received_response.select(*key).collect()), key=repr)
