"""Streaming jobs stopped and restarted over a growing input folder."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F
from offerlens.operators import events as ev
from offerlens.operators.catalog import load_offers
from offerlens.sources.readers import read_event_log, read_offer_catalog
from offerlens.sources.schemas import OFFER_EVENTS_SCHEMA
from offerlens.sources.storage import committed_batches, read_batches, write_batch_once
from offerlens.streaming import ingest, live


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arriving(spark, data_root, tmp_path_factory):
    """The odd log cut by logged_at into three files that arrive one by one."""
    src = f"{data_root}/odd"
    raw = read_event_log(spark, f"{src}/offer_events.parquet")
    cuts = ["2025-09-10", "2025-09-20"]
    parts = [
        raw.where(F.col("logged_at") < F.lit(cuts[0]).cast("timestamp")),
        raw.where((F.col("logged_at") >= F.lit(cuts[0]).cast("timestamp"))
                  & (F.col("logged_at") < F.lit(cuts[1]).cast("timestamp"))),
        raw.where(F.col("logged_at") >= F.lit(cuts[1]).cast("timestamp")),
    ]
    staging = tmp_path_factory.mktemp("staging")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{staging}/part{i}")
    offers = load_offers(read_offer_catalog(spark, f"{src}/offer_catalog.parquet"))
    return raw, staging, offers


def _arrive(spark, staging, inbox, i):
    df = spark.read.parquet(f"{staging}/part{i}")
    df.coalesce(1).write.mode("errorifexists").parquet(f"{inbox}/drop{i}")


def _inbox_stream(spark, inbox):
    return spark.readStream.schema(read_event_log(spark, inbox + "/*").schema).option(
        "recursiveFileLookup", "true").parquet(str(inbox))


def test_ingest_restarts_without_loss_or_copies(spark, arriving, tmp_path):
    raw, staging, _ = arriving
    inbox, out, ck = tmp_path / "inbox", tmp_path / "out", tmp_path / "ck"
    for i in range(3):
        _arrive(spark, staging, inbox, i)
        qs = ingest.start_ingest(_inbox_stream(spark, str(inbox)), str(out), str(ck))
        qs.events.awaitTermination()
        qs.quarantine.awaitTermination()
    qs = ingest.start_ingest(_inbox_stream(spark, str(inbox)), str(out), str(ck))
    qs.events.awaitTermination()
    qs.quarantine.awaitTermination()
    assert same(ingest.read_ingested(spark, str(out)), ev.parse_event_log(raw))
    assert same(ingest.read_quarantined(spark, str(out)), ev.quarantine_events(raw))


def test_hourly_counts_do_not_double_count(spark, arriving, tmp_path):
    raw, staging, _ = arriving
    inbox, changes, ck = tmp_path / "inbox", tmp_path / "changes", tmp_path / "ck"
    for i in range(3):
        _arrive(spark, staging, inbox, i)
        live.start_hourly_event_counts(ev.parse_event_log(_inbox_stream(spark, str(inbox))), str(changes),
                                       str(ck)).awaitTermination()
        if i == 1:
            # Later reads start from this snapshot plus the batches after it.
            assert live.compact_live(spark, str(changes), "hourly_event_counts") is not None
    live.start_hourly_event_counts(ev.parse_event_log(_inbox_stream(spark, str(inbox))), str(changes),
                                   str(ck)).awaitTermination()
    got = live.read_hourly_event_counts(spark, str(changes))
    parsed = ev.parse_event_log(raw)
    expected = parsed.groupBy("time", "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("amount").cast("decimal(18,6)")).cast("double").alias("amount_sum"))
    assert same(got, expected)


def test_customer_spend_counts_late_purchases_and_redeliveries_once(spark, tmp_path):
    # Made-up purchases: the second file repeats one and brings one logged 20 days before the newest.
    day = lambda d, m=0: dt.datetime(2025, 9, d, 12, m, tzinfo=dt.timezone.utc)
    buys = lambda cid, hour, amount, at: (cid, "transaction", hour, json.dumps({"amount": amount}), at)
    files = [[buys("a", 1, 5, day(2)), buys("a", 1, 5, day(2, 1)), buys("b", 9, 2, day(25)), buys("a", 1, 5, day(2))],
             [buys("a", 1, 5, day(2)), buys("a", 0, 2.5, day(5)), buys("c", 3, 1, None), buys("b", 9, 2, day(25))],
             [("d", "offer viewed", 3, "{}", day(26))]]
    inbox, changes, ck = tmp_path / "inbox", str(tmp_path / "changes"), str(tmp_path / "ck")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, OFFER_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{inbox}/drop{i}")
        live.start_customer_spend(_inbox_stream(spark, str(inbox)), changes, ck).awaitTermination()
    expected = {("a", 3, 12.5, 0, 1), ("b", 1, 2.0, 9, 9), ("c", 1, 1.0, 3, 3)}
    assert {tuple(r) for r in live.read_customer_spend(spark, changes).collect()} == expected
    live.merge_purchases(spark.createDataFrame(files[1], OFFER_EVENTS_SCHEMA), changes, 1)  # a replay
    assert {tuple(r) for r in live.read_customer_spend(spark, changes).collect()} == expected


def test_batch_store_writes_once(spark, tmp_path):
    root = str(tmp_path / "store")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert write_batch_once(spark, df, root, 5)
    assert not write_batch_once(spark, df, root, 5)
    assert list(committed_batches(spark, root)) == [5]
    assert read_batches(spark, root, "k int, v string").count() == 1


def test_exposed_spend_matches_brute_force_on_every_day(spark, arriving, tmp_path):
    from offerlens.streaming.exposure import event_timestamp, read_exposed_spend, start_exposed_spend

    raw, _, offers = arriving
    # Files cut by event time, so that no row arrives after the watermark passed it.
    inbox = tmp_path / "inbox"
    bounds = [(0, 250), (250, 500), (500, 10_000)]
    for i, (lo, hi) in enumerate(bounds):
        raw.where((F.col("time") >= lo) & (F.col("time") < hi)).coalesce(1).write.parquet(f"{inbox}/drop{i}")
        start_exposed_spend(ev.parse_event_log(_inbox_stream(spark, str(inbox))), offers, str(tmp_path / "out"),
                            str(tmp_path / "ck")).awaitTermination()
    got = read_exposed_spend(spark, str(tmp_path / "out"))
    parsed = ev.parse_event_log(raw)
    r = parsed.where("event = 'offer received'").join(
        offers.select(F.col("offerid").alias("offer"), "offer_type", "duration_hour"), "offer").select(
        F.col("cid").alias("r_cid"), "offer_type", F.col("time").alias("rt"), "duration_hour")
    p = parsed.where("event = 'transaction'").select("cid", "time", "amount", "logged_at")
    exposed = p.join(r, (p.cid == r.r_cid) & (p.time >= r.rt) & (p.time <= r.rt + r.duration_hour)) \
        .select("cid", "time", "amount", "logged_at", "offer_type").distinct()
    expected = exposed.groupBy(F.to_date(event_timestamp(F.col("time"))).alias("day"), "offer_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("amount").cast("decimal(18,6)")).cast("double").alias("spend"))
    assert got.count() > 0
    assert same(got, expected)


def test_exposed_spend_of_a_busy_account_is_stored_once_per_purchase_and_type(spark, tmp_path):
    from offerlens.streaming import exposure

    offers = spark.createDataFrame([("o", "bogo", 48.0)], "offerid string, offer_type string, duration_hour double")
    row = lambda event, time, i: ("busy", event, time, "o" if event == ev.RECEIVED else None, None if event == ev.RECEIVED else 1.0 + i, None)
    schema = "cid string, event string, time bigint, offer string, amount double, logged_at timestamp"
    first = [row(ev.RECEIVED, 100, i) for i in range(300)] + [row(ev.TRANSACTION, 110, i) for i in range(200)]
    late = [row(ev.TRANSACTION, 40, 0), row(ev.RECEIVED, 105, 0), row(ev.TRANSACTION, 118, 0)]
    out = str(tmp_path / "out")
    for batch_id, rows in enumerate([first, late, [], late[2:]]):
        exposure.merge_exposed(spark.createDataFrame(rows, schema), offers, out, batch_id)
        exposure.merge_exposed(spark.createDataFrame(rows, schema), offers, out, batch_id)  # a replay
    assert read_batches(spark, out, exposure.EXPOSED).where("batch_id = 0").count() == 200
    assert [r["purchases"] for r in exposure.read_exposed_spend(spark, out).collect()] == [201]
    # More than two days before the latest rows of both kinds: dropped.
    assert read_batches(spark, f"{out}/_rows", exposure.ROWS).where("time = 40").count() == 0
