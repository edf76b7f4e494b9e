"""Consecutive positions (1, 2, 3, ...) over an ordering, without one big task.

A ``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-partitioned by the ordering, each partition
is numbered locally, and a tiny table of per-partition counts (one row per
partition, the only thing the driver sees) gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (ties broken arbitrarily
    but consistently, so give a total order)."""
    order = list(order)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
