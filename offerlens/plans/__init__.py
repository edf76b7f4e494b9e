"""Named queries over a folder of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` reading
``offer_catalog``, ``customer_profile`` and ``offer_events`` from
``<data_dir>/<table>.parquet``.  Where a query's result can be stated in plain
SQL, the SQL sits beside it as a module constant; the tests run it in DuckDB
over the same files and compare.
"""
