"""Histograms and means of customer feature columns, split by a category.

The columns are stacked into (column, hue, x) rows, so one aggregation serves
any number of columns.  Each (column, hue) group is binned over its own range:
ten equal-width bins from its minimum to its maximum, right-open except the
last, which also holds the maximum; a constant group is widened by 0.5 each
way.  Bin edges are ``lo + k * w`` with ``w = (hi - lo) / 10``, and a value's
bin is found by comparing it with those same edges, so a value on an edge
lands where the edge says it does, without rounding surprises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.ranking import with_positions

DEFAULT_COLUMNS = (
    "age",
    "income",
    "amount_tr_mean",
    "transaction_time_tr_count",
    "offer_count_ratio",
    "offer_amount_ratio",
)
DEFAULT_HUE = "gender"
BINS = 10


def stacked_values(features: DataFrame, columns: Sequence[str], hue: str) -> DataFrame:
    """(column, hue, x) for every non-NULL value of each column with a non-NULL hue."""
    cols = [c for c in columns if c != hue]
    return (
        features.where(F.col(hue).isNotNull())
        .select(
            F.col(hue).cast("string").alias("hue"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols
            ])).alias("_v"),
        )
        .select(F.col("_v.column").alias("column"), "hue", F.col("_v.x").alias("x"))
        .where(F.col("x").isNotNull() & ~F.isnan("x"))
    )


def _edge(k) -> F.Column:
    return F.col("lo") + F.lit(k) * F.col("w")


def grouped_histogram_table(values: DataFrame) -> DataFrame:
    """Bins of stacked values: column, hue, bin, bin_lo, bin_hi, count; empty bins included."""
    ranges = values.groupBy("column", "hue").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranges = ranges.select(
        "column", "hue",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / BINS)
    # ``ranges`` has one row per (column, hue).  Spark broadcasts it when its
    # estimated size allows; otherwise adaptive execution splits the
    # partitions of large categories.
    binned = values.join(ranges, ["column", "hue"])
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)),
                    F.lit(BINS))
    b = F.when(F.col("x") < _edge(guess - 1), guess - 1).when(F.col("x") >= _edge(guess), guess + 1).otherwise(guess)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(BINS))
    counts = binned.withColumn("bin", b).groupBy("column", "hue", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(BINS))))
    return all_bins.join(counts, ["column", "hue", "bin"], "left").select(
        "column", "hue", F.col("bin").cast("int"),
        _edge(F.col("bin") - 1).alias("bin_lo"), _edge(F.col("bin")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def profile_distributions(features: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS,
                          hue: str = DEFAULT_HUE) -> DataFrame:
    """Ten-bin histograms of ``columns`` per value of ``hue``."""
    return grouped_histogram_table(stacked_values(features, columns, hue))


def grouped_histogram(features: DataFrame, column: str = "amount_tr_mean", hue: str = DEFAULT_HUE) -> DataFrame:
    """Ten-bin histogram of one column per value of ``hue``."""
    return grouped_histogram_table(stacked_values(features, [column], hue)).drop("column")


def grouped_means(features: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS, hue: str = DEFAULT_HUE) -> DataFrame:
    """Mean and count of each column's non-NULL values per value of ``hue``."""
    return stacked_values(features, columns, hue).groupBy("column", "hue").agg(
        F.avg("x").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def sorted_categories(features: DataFrame, hue: str = DEFAULT_HUE) -> DataFrame:
    """Distinct non-NULL values of ``hue`` with their 1-based position in
    ascending code-point order."""
    values = features.where(F.col(hue).isNotNull()).select(F.col(hue).cast("string").alias("value")).distinct()
    return with_positions(values, [F.col("value")], "position").select("value", "position")
