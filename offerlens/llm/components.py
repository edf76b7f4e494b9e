"""Connected components of links between rows, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.sources.storage import new_run_dir, write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the links ``a``, ``b``.

    Each round a node takes the smallest label among its neighbours' and then
    the label of that label, so paths shrink by half or better.  Every round's
    labels are stored, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_and_reload(spark, both, f"{folder}/links")
    labels = write_and_reload(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offered"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "offered").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("jumped"))
        moved = lower.join(jump, "label").select("node", "was", F.least("label", "jumped").alias("component"))
        stored = write_and_reload(spark, moved, f"{folder}/{step}")
        changed = stored.where(F.col("was") != F.col("component")).limit(1).count()
        labels = stored.select("node", "component")
        if not changed:
            return labels
