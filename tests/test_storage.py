"""Writing several tables of one job side by side, and compacting change logs."""

import pytest
from offerlens.sources.staging import staged_table
from offerlens.sources.storage import (
    committed_snapshots, compact_changes, latest_by_key, new_run_dir, read_batches, read_changes, require_own_checkpoint,
    write_and_reload_all, write_batch_once,
)


def test_concurrent_writes_store_every_table_whole(spark):
    out = new_run_dir(spark, "storage_test")
    tables = {
        "evens": spark.range(0, 10_000, 2).withColumnRenamed("id", "n"),
        "odds": spark.range(1, 10_000, 2).withColumnRenamed("id", "n"),
        "empty": spark.range(0).withColumnRenamed("id", "n"),
    }
    stored = write_and_reload_all(spark, tables, out, parallelism=2)
    assert set(stored) == set(tables)
    for name, df in tables.items():
        assert sorted(r.n for r in stored[name].collect()) == sorted(r.n for r in df.collect())
        assert [(f.name, f.dataType) for f in stored[name].schema] == [(f.name, f.dataType) for f in df.schema]


def test_concurrent_writes_never_overwrite(spark):
    out = new_run_dir(spark, "storage_test")
    first = {"t": spark.range(3)}
    write_and_reload_all(spark, first, out)
    with pytest.raises(Exception):
        write_and_reload_all(spark, {"t": spark.range(5)}, out)
    assert spark.read.parquet(f"{out}/t").count() == 3


def _nulls_first(row):
    return (row[0] is not None, row[0] or "", row[1])


def _brute_current(batches):
    """Newest batch's rows for every key, from plain Python."""
    newest = {}
    for batch_id, rows in batches.items():
        for key, _ in rows:
            newest[key] = max(newest.get(key, batch_id), batch_id)
    return sorted(((key, v) for batch_id, rows in batches.items() for key, v in rows if newest[key] == batch_id),
                  key=_nulls_first)


def test_compacted_change_log_reads_like_the_full_log(spark):
    root = new_run_dir(spark, "storage_test") + "/changes"
    schema = "k string, v bigint"
    # Keys: 'a' rewritten after the snapshot, 'b' with two rows in its newest batch, NULL as a key of its
    # own, 'c' only before the snapshot, 'd' only after it.
    batches = {
        0: [("a", 1), ("b", 1), (None, 1), ("c", 1)],
        1: [("b", 2), ("b", 3), (None, 2)],
        2: [("a", 4), ("d", 1)],
        3: [("d", 2), ("d", 3)],
    }

    def store(ids):
        for batch_id in ids:
            write_batch_once(spark, spark.createDataFrame(batches[batch_id], schema), root, batch_id)

    def current():
        return sorted(((r.k, r.v) for r in read_changes(spark, root, schema, ["k"]).collect()), key=_nulls_first)

    def expected(ids):
        return _brute_current({i: batches[i] for i in ids})

    store([0, 1])
    assert compact_changes(spark, root, schema, ["k"]) == 1
    assert current() == expected([0, 1])
    store([2, 3])
    assert current() == expected([0, 1, 2, 3])
    full = sorted(((r.k, r.v) for r in latest_by_key(read_batches(spark, root, schema), ["k"]).collect()),
                  key=_nulls_first)
    assert full == current()
    assert compact_changes(spark, root, schema, ["k"]) == 3
    assert compact_changes(spark, root, schema, ["k"]) == 3
    assert sorted(committed_snapshots(spark, root)) == [1, 3]
    assert current() == expected([0, 1, 2, 3])


def test_compacting_an_empty_log_does_nothing(spark):
    root = new_run_dir(spark, "storage_test") + "/changes"
    assert compact_changes(spark, root, "k string, v bigint", ["k"]) is None
    assert read_changes(spark, root, "k string, v bigint", ["k"]).count() == 0


def test_a_failing_table_fails_the_job_and_leaves_the_others_whole(spark):
    from pyspark.sql import functions as F

    out = new_run_dir(spark, "storage_test")
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("bad row"))).otherwise(
        F.col("id")).alias("n"))
    with pytest.raises(Exception, match="bad row"):
        write_and_reload_all(spark, {"good": spark.range(100).withColumnRenamed("id", "n"), "broken": broken}, out)
    assert spark.read.parquet(f"{out}/good").count() == 100


def test_a_filled_store_refuses_a_new_checkpoint(spark, tmp_path):
    store, old = f"{tmp_path}/store", tmp_path / "old"
    require_own_checkpoint(spark, store, f"{tmp_path}/first")  # an empty store takes any
    write_batch_once(spark, spark.range(3), store, 0)
    (old / "offsets").mkdir(parents=True)
    require_own_checkpoint(spark, store, str(old))
    with pytest.raises(ValueError, match="another checkpoint"):
        require_own_checkpoint(spark, store, f"{tmp_path}/new")


def test_a_single_batch_is_read_without_looking_for_newer_versions(spark):
    root = new_run_dir(spark, "storage_test") + "/changes"
    write_batch_once(spark, spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v bigint"), root, 0)
    current = read_changes(spark, root, "k string, v bigint", ["k"])
    assert sorted(r.v for r in current.collect()) == [1, 2, 3]
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()


def test_staged_partitions_are_written_without_a_sort(spark):
    """Sorting by partition would hold all rows of a task in memory, which grows with the size of the input files."""
    rows = lambda session: session.range(10_000).selectExpr("id", "id % 4 AS part")
    before = dict(spark.conf.getAll)
    stored = staged_table(spark, "unsorted", [], rows, partition_by=["part"], salt=new_run_dir(spark, "storage_test"))
    assert sorted(map(tuple, stored.select("id", "part").collect())) == [(i, i % 4) for i in range(10_000)]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    write = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "/staged/unsorted/" in p]
    assert write and not any("Sort" in p for p in write)
    assert dict(spark.conf.getAll) == before
