from offerlens.cli import available_queries, main


def test_cli_lists_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "offer_scorecard" in out and "attribute_responses" in out


def test_queries_take_spark_and_folder():
    queries = available_queries()
    assert len(queries) >= 75
    assert "attribution_tables" not in queries


def test_cli_compacts_a_live_table(spark, capsys):
    from offerlens.sources.storage import committed_snapshots, new_run_dir, write_batch_once
    from offerlens.streaming import live

    changes = new_run_dir(spark, "cli_test")
    assert main(["compact", "customer_spend", changes]) == 0
    assert "nothing committed" in capsys.readouterr().out
    schema, _ = live.LIVE_TABLES["customer_spend"]
    write_batch_once(spark, spark.createDataFrame([("c1", 2, 10.5, 3, 7)], schema), changes, 0)
    write_batch_once(spark, spark.createDataFrame([("c1", 3, 12.5, 3, 9)], schema), changes, 1)
    assert main(["compact", "customer_spend", changes]) == 0
    assert "up to 1" in capsys.readouterr().out
    assert sorted(committed_snapshots(spark, changes)) == [1]
    assert [tuple(r) for r in live.read_customer_spend(spark, changes).collect()] == [("c1", 3, 12.5, 3, 9)]
    assert main(["compact", "no_such_table", changes]) == 2
