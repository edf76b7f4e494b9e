"""Physical plans of the core jobs: no Python evaluation, no cross products,
filters and column pruning reach the parquet scan."""

import pytest
from pyspark.sql import functions as F

from offerlens.operators import attribution as attr
from offerlens.operators import events as ev
from offerlens.operators import timeline
from offerlens.plans import attribution_queries, customer_queries, inputs, report_queries
from offerlens.sources.storage import write_and_reload

QUERIES = [
    attribution_queries.response_rate_by_offer_type,
    attribution_queries.offer_responses,
    customer_queries.customer_stats,
    report_queries.overlapping_receipts,
    report_queries.spend_in_offer_window,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_is_jvm_only(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def core_plans(spark, data_dir):
    """The attribution as one plan over the staged log, instead of its stored tables."""
    return attr.attribute_responses(inputs.parsed_log(spark, data_dir), inputs.offers(spark, data_dir))


def test_event_scan_is_pruned(spark, data_root):
    scans = [line for line in plan_text(core_plans(spark, f"{data_root}/sf0.001").response).splitlines()
             if "FileScan" in line and "parsed_event_log" in line]
    assert scans
    for line in scans:
        # Each branch reads one event-type partition of the staged log and only its columns.
        assert "PartitionFilters: [isnotnull(event" in line and "= offer" in line or "= transaction" in line
        assert "value" not in line.split("ReadSchema:")[1]


def test_payloads_are_parsed_once(spark, data_root):
    assert plan_text(ev.parse_event_log(inputs.raw_events(spark, f"{data_root}/sf0.001"))).count("from_json(") == 1


def test_view_matching_joins_on_time_buckets(spark, data_root):
    text = plan_text(core_plans(spark, f"{data_root}/sf0.001").received_view)
    joins = [line for line in text.splitlines() if "Join" in line and "_bucket" in line]
    assert joins, "the view match must join on (customer, offer, time bucket)"
    assert "Generate explode(sequence(" in text


def test_customer_stats_combine_map_side(spark, data_root):
    text = plan_text(customer_queries.customer_stats(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in text or "partial_sum" in text


def test_reports_read_the_stored_attribution(spark, data_root):
    for query in (customer_queries.customer_stats, attribution_queries.response_rate_by_offer_type, report_queries.claim_cannibalization):
        text = plan_text(query(spark, f"{data_root}/sf0.001"))
        assert "parsed_event_log" not in text and "staged/attribution" in text


def test_purchases_are_credited_without_a_join(spark, data_root):
    tables = core_plans(spark, f"{data_root}/sf0.001")
    empty = spark.createDataFrame([], tables.received_view_comp.schema)
    text = plan_text(attr.purchase_attribution(ev.all_transactions(inputs.parsed_log(spark, f"{data_root}/sf0.001")), empty))
    assert "Join" not in text and text.count("Exchange") == 1


def test_the_attribution_shuffles_the_log_once(spark, data_root):
    """The other exchange takes the counted rows of busy accounts only."""
    data_dir = f"{data_root}/sf0.001"
    text = plan_text(timeline.matched_timeline(inputs.parsed_log(spark, data_dir), inputs.offers(spark, data_dir)))
    assert text.count("Exchange hashpartitioning(") <= 2 and "SortMergeJoin" not in text


@pytest.mark.parametrize("query", [report_queries.purchase_gaps, report_queries.repeat_receipts, report_queries.spend_in_offer_window], ids=lambda q: q.__name__)
def test_reports_per_customer_shuffle_the_log_once(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert text.count("Exchange hashpartitioning(") <= 2 and "SortMergeJoin" not in text


def test_partitions_of_customers_do_not_grow_with_the_log(spark):
    rows = spark.range(3000).select((F.col("id") % 700).cast("string").alias("cid"), "id")
    assert timeline.by_customer(rows, 10).rdd.getNumPartitions() == 300


def test_a_dominant_customer_is_split_over_tasks(spark, tmp_path):
    """With broadcasts off, the shared account's partition is read by several tasks of the cohort join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 400_000, numPartitions=8).select(
            F.when(F.col("id") % 2 == 0, "shared").otherwise(F.concat(F.lit("c"), F.col("id") % 5000)).alias("cid"),
            F.when(F.col("id") < 20_000, ev.RECEIVED).otherwise(ev.TRANSACTION).alias("event"), (F.col("id") % 700).alias("time"),
            F.lit(None).cast("string").alias("offer"), F.rand(1).alias("amount"), F.lit(None).cast("timestamp").alias("logged_at"))
        parsed = write_and_reload(spark, rows, f"{tmp_path}/log")
        recipients = write_and_reload(spark, ev.customers_with(parsed, ev.RECEIVED), f"{tmp_path}/recipients")
        cohort = ev.cohort_transactions(parsed, recipients)
        assert len(cohort.collect()) == 380_000
        assert "skewed" in plan_text(cohort)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
