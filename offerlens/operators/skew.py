"""Joins that stay balanced when a few keys hold a large share of the rows.

Rows that share a key meet in one task of a shuffled join.  A group with more
than a thousandth of all rows is one of fewer than a thousand such groups, so
these few can be sent to every task and joined where the rows already are.
Only rows of smaller groups are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is joined without a shuffle.
HOT_PART = 1000


def with_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` to their group's values; ``groups`` has one row per key and its row count ``size``.

    Both tables are read more than once, so pass stored ones.  Rows with a
    NULL key belong to no group and get NULL values.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) / HOT_PART
    known = rows.join(F.broadcast(groups.where(F.col(size) > least)), keys, "left").select(*rows.columns, *(c for c in groups.columns if c not in keys))
    settled = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys), F.col(size).isNotNull())
    others = known.where(~settled).select(*rows.columns).join(groups.where(F.col(size) <= least), keys, "left")
    return known.where(settled).unionByName(others)
