"""Group joins that keep dominant keys out of the shuffle, against a plain join."""

from collections import Counter

from pyspark.sql import functions as F

from offerlens.operators.skew import with_group_values


def test_dominant_small_and_null_keys_get_their_values(spark):
    keys = ["hot"] * 5000 + [f"k{i % 3000}" for i in range(6000)] + [None] * 7 + ["alone"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k string")
    groups = rows.where("k <> 'alone'").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = with_group_values(rows, groups, ["k"], "n").collect()
    sizes, firsts = Counter(keys), {}
    for i, k in enumerate(keys):
        firsts.setdefault(k, i)
    known = lambda k: k is not None and k != "alone"
    assert sorted((r["id"], r["k"], r["n"], r["first"]) for r in found) == [
        (i, k, sizes[k] if known(k) else None, firsts[k] if known(k) else None) for i, k in enumerate(keys)]
    assert with_group_values(rows.limit(0), groups.limit(0), ["k"], "n").count() == 0
