"""The bucketed as-of join against a brute-force search, with a hot key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.operators.intervals import DEFAULT_BUCKET_HOURS, event_col, first_in_window


def brute(probes, events):
    out = {}
    for pid, key, start, end, need in probes:
        hits = [(t, -a) for k, t, a in events if k == key and start <= t <= end and a >= need]
        if hits:
            t, neg = min(hits)
            out[pid] = (t, -neg)
    return out


probe_st = st.lists(
    st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 200), st.integers(0, 100), st.integers(0, 5)),
    min_size=1, max_size=30)
event_st = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 300), st.integers(0, 8)),
    max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(probe_st, event_st)
def test_first_in_window_matches_brute_force(spark, raw_probes, raw_events):
    probes = [(i, k, s, s + d, float(n)) for i, (k, s, d, n) in enumerate(raw_probes)]
    # One row per (key, time): the largest amount, as the operator expects.
    best = {}
    for k, t, a in raw_events:
        best[(k, t)] = max(best.get((k, t), a), a)
    events = [(k, t, float(a)) for (k, t), a in best.items()]
    pdf = spark.createDataFrame(probes, "pid int, key string, start bigint, stop bigint, need double")
    edf = spark.createDataFrame(events or [("none", -1, 0.0)], "key string, t bigint, amount double")
    got = first_in_window(pdf, edf, [("key", "key")], "start", "stop", "t", ["amount"],
                          condition=event_col("amount") >= F.col("need"), bucket_hours=24)
    result = {r["pid"]: (r["t"], r["amount"]) for r in got.collect()}
    assert result == brute(probes, events)


def test_a_ten_day_window_touches_two_buckets_at_most():
    starts = range(2 * DEFAULT_BUCKET_HOURS)
    assert max((start + 240) // DEFAULT_BUCKET_HOURS - start // DEFAULT_BUCKET_HOURS + 1 for start in starts) == 2
