"""Demographic segments of customers that meet a preference condition.

A *segment* is one observed combination of the group columns (by default
gender, age band, income band and join-year band).  Segments only hold
customers whose metric passes the condition and whose group columns are all
known.  Each reports its size and the unweighted mean of its customers' mean
purchase and purchase count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.ratios import PREFERENCE_RATIOS

DEFAULT_METRIC = "informational_offer_ratio"
DEFAULT_GROUPS = ("gender", "age_range", "income_range", "became_member_year")
DEFAULT_TOP = 10


def metric_condition(metric: str, condition: Column | str | None = None) -> Column:
    """The filter of a metric: ``metric = 1`` by default.

    ``condition`` is either a Column or SQL text such as ``'>= 0.5'`` (a
    comparison applied to the metric) or a full boolean expression.  NULL
    never passes.
    """
    m = F.col(metric)
    if condition is None:
        cond = m == 1
    elif isinstance(condition, Column):
        cond = condition
    else:
        text = condition.strip()
        cond = F.expr(f"`{metric}` {text}") if text[:1] in "=<>!" else F.expr(text)
    return F.coalesce(cond, F.lit(False))


def filter_by_metric(features: DataFrame, metric: str = DEFAULT_METRIC,
                     condition: Column | str | None = None) -> DataFrame:
    """Customers whose metric meets the condition."""
    return features.where(metric_condition(metric, condition))


def discover_segments(features: DataFrame, metric: str = DEFAULT_METRIC, condition: Column | str | None = None,
                      groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """One row per observed combination of ``groups`` among passing customers:
    count (non-NULL metric), tr_amount_mean and tr_count_mean."""
    groups = list(groups)
    passing = filter_by_metric(features, metric, condition).dropna(subset=groups)
    return passing.groupBy(*groups).agg(
        F.count(metric).alias("count"),
        F.avg("amount_tr_mean").alias("tr_amount_mean"),
        F.avg("transaction_time_tr_count").alias("tr_count_mean"),
    )


def top_segments(segments: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS, k: int = DEFAULT_TOP) -> DataFrame:
    """The first ``k`` segments by size, then purchase count, then spend (means
    compared at 6 decimals), then the group values; with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k merged at the
    end, so no full sort of the segments is done.
    """
    order = [
        F.desc("count"),
        F.desc(F.round("tr_count_mean", 6)),
        F.desc(F.round("tr_amount_mean", 6)),
        *[F.asc(g) for g in groups],
    ]
    top = segments.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), *groups, "count", "tr_amount_mean", "tr_count_mean")


def segment_marginals(segments: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Segment size along each group column separately: (dimension, value, count)."""
    groups = list(groups)
    stacked = segments.select(
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("dimension"), F.col(g).cast("string").alias("value")) for g in groups
        ])).alias("_d"),
        "count",
    )
    return stacked.groupBy("_d.dimension", "_d.value").agg(F.sum("count").cast("bigint").alias("count"))


def preference_segment_matrix(features: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Segments for every preference ratio at once, tagged with the ratio's name.

    Each customer row is exploded into one row per ratio equal to 1, and a
    single aggregation groups by (metric, groups), instead of seven passes.
    """
    groups = list(groups)
    names = list(PREFERENCE_RATIOS)
    tagged = features.select(
        *groups, "amount_tr_mean", "transaction_time_tr_count",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
        ])).alias("_m"),
    ).where(F.col("_m.value") == 1).dropna(subset=groups)
    return tagged.groupBy(F.col("_m.metric").alias("metric"), *groups).agg(
        F.count("_m.value").alias("count"),
        F.avg("amount_tr_mean").alias("tr_amount_mean"),
        F.avg("transaction_time_tr_count").alias("tr_count_mean"),
    )
