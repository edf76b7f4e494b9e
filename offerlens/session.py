"""A session configured the way the jobs are meant to run.

Library operators never change session settings; this helper is for command
line runs and tests.  Adaptive execution re-plans joins and coalesces small
shuffle partitions at run time, and its skew handling splits the partition of
a customer key that holds a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "offerlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings.

    ``master=None`` keeps the master chosen by ``spark-submit``, and
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
