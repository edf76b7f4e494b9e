"""First match within an interval: a bounded forward as-of join.

For each *probe* row (a receipt, say) with a closed window ``[start, end]``,
find the earliest *event* with equal keys whose time falls in the window and
that passes an optional predicate, and attach that event's columns.

Spark has no native as-of join, and a plain join on the keys alone compares
every probe of a customer with every event of that customer, which is
quadratic for a busy account.  Here time is cut into buckets: each probe is
exploded over the few buckets its window touches (a window of up to 10 days
touches one or two 10-day buckets; shorter buckets would copy, and shuffle, each
probe once a day), events are tagged with their one bucket, and the
equi-join runs on (keys, bucket).  The window and predicate become a filter on
the joined rows, and the earliest match per probe is a ``min`` / ``min_by``
hash aggregate, which Spark combines map-side before the shuffle.

The caller passes events with at most one row per (keys, time) -- for
purchases, the largest purchase of the hour -- so a probe meets at most
``bucket_hours`` events per bucket, however busy the customer is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_HOURS = 240


def pairs_in_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[tuple[str, str]],
    start: str,
    end: str,
    event_time: str,
    event_columns: Sequence[str] = (),
    end_inclusive: bool = True,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Every probe with each event of its keys in its window, by a join on (keys, bucket).

    The event's time is ``event_time_col``, its columns are ``event_col``.
    """
    b = F.lit(bucket_hours)
    bucketed = probes.where(F.col(end) >= F.col(start)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(start) / b), F.floor(F.col(end) / b))))
    renamed = {probe_col: f"_k{i}" for i, (probe_col, _) in enumerate(keys)}
    ev = events.select(
        *[F.col(ev_col).alias(renamed[probe_col]) for probe_col, ev_col in keys],
        F.col(event_time).alias("_t"),
        *[F.col(c).alias(f"_e_{c}") for c in event_columns],
    ).withColumn("_bucket", F.floor(F.col("_t") / b))
    cond = bucketed["_bucket"] == ev["_bucket"]
    for probe_col, _ in keys:
        cond = cond & (bucketed[probe_col] == ev[renamed[probe_col]])
    upper = F.col("_t") <= F.col(end) if end_inclusive else F.col("_t") < F.col(end)
    return bucketed.join(ev, cond, "inner").where((F.col("_t") >= F.col(start)) & upper)


def first_in_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[tuple[str, str]],
    start: str,
    end: str,
    event_time: str,
    event_columns: Sequence[str] = (),
    condition: Column | None = None,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Probes that have a matching event, with the earliest event's time and columns.

    ``keys`` pairs a probe column with the event column it must equal.
    ``start`` and ``end`` are probe columns bounding the window, both
    inclusive.  ``condition`` may refer to probe and event columns.  The
    result has one row per distinct probe row (identical probes collapse);
    all probe columns are kept.
    """
    probe_cols = list(probes.columns)
    joined = pairs_in_window(probes, events, keys, start, end, event_time, event_columns, bucket_hours=bucket_hours)
    if condition is not None:
        joined = joined.where(condition)
    # Events are unique per (keys, time), so the earliest time identifies one
    # event and ``min_by`` picks its columns; both keep hash aggregation.
    matched = joined.groupBy(*probe_cols).agg(
        F.min("_t").alias(event_time),
        *[F.min_by(F.col(f"_e_{c}"), F.col("_t")).alias(c) for c in event_columns],
    )
    return matched


def event_col(name: str) -> Column:
    """Refers to an event column inside ``condition``."""
    return F.col(f"_e_{name}")


def aggregate_in_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[tuple[str, str]],
    start: str,
    end: str,
    event_time: str,
    aggregates: Sequence[Column],
    end_inclusive: bool = True,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Aggregates over the events falling in each probe's window.

    Same bucketed join as ``first_in_window``; ``aggregates`` are evaluated
    per probe over its matching events (refer to event columns with
    ``event_col``).  Probes without a matching event are absent; the caller
    joins back to fill zeros.  Events should be pre-aggregated per (keys,
    time) so that a probe meets a bounded number of rows.
    """
    probe_cols = list(probes.columns)
    ev_cols = [c for c in events.columns if c not in {ec for _, ec in keys} and c != event_time]
    joined = pairs_in_window(probes, events, keys, start, end, event_time, ev_cols, end_inclusive, bucket_hours)
    return joined.groupBy(*probe_cols).agg(*aggregates)


def event_time_col() -> Column:
    """Refers to the event time inside ``aggregate_in_window`` aggregates."""
    return F.col("_t")
