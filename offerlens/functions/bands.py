"""Right-closed bands and the parts of the integer join date.

A band is labelled ``(lo, hi]`` and holds values with ``lo < x <= hi``; values
outside every band, and NULL, get NULL.  Spark's ``Bucketizer`` is left-closed
and would put age 35 in the second band, so the bands are written as a chain
of ``when`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges used for the customer profile.
MEMBER_YEAR_EDGES = (2012, 2014, 2016, 2018)
AGE_EDGES = (17, 35, 55, 75, 100)
INCOME_THOUSANDS_EDGES = (29, 45, 60, 75, 90, 120)


def band_label(lo, hi) -> str:
    return f"({lo}, {hi}]"


def right_closed_band(x: Column, edges: Sequence[float]) -> Column:
    """The label ``(lo, hi]`` of the band holding ``x``, or NULL."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(band_label(lo, hi))) if expr is None else expr.when(cond, F.lit(band_label(lo, hi)))
    return expr


def member_date_text(became_member_on: Column) -> Column:
    """The join date as its decimal text, e.g. ``'20170728'``."""
    return became_member_on.cast("string")


def member_year(became_member_on: Column) -> Column:
    """Characters 1-4 of the join date as an integer; no date validation."""
    return _digits(F.substring(member_date_text(became_member_on), 1, 4))


def member_month(became_member_on: Column) -> Column:
    """Characters 5-6 of the join date as an integer; 13 is possible, NULL if absent."""
    return _digits(F.substring(member_date_text(became_member_on), 5, 2))


def _digits(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def is_calendar_date(became_member_on: Column) -> Column:
    """True when the join date is a real ``yyyymmdd`` calendar date."""
    s = member_date_text(became_member_on)
    return (
        s.rlike("^[0-9]{8}$")
        & F.try_to_timestamp(s, F.lit("yyyyMMdd")).isNotNull()
    )
