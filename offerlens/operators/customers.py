"""The cleaned customer profile and the profile feed's quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.bands import (
    AGE_EDGES,
    INCOME_THOUSANDS_EDGES,
    MEMBER_YEAR_EDGES,
    is_calendar_date,
    member_month,
    member_year,
    right_closed_band,
)

# Ages above this are implausible; 118 marks a profile without demographics.
MAX_AGE = 100
AGE_NOT_GIVEN = 118

PROFILE_COLUMNS = [
    "cid",
    "gender",
    "age",
    "became_member_on",
    "income",
    "became_member_month",
    "became_member_year",
    "age_range",
    "income_range",
]


def prepare_customers(profile: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Customers aged ``max_age`` or less (NULL ages dropped), one row per exact
    copy group, with income in thousands, the join month, and right-closed bands
    for join year, age and income.
    """
    kept = profile.where(F.col("age") <= max_age).distinct()
    income_k = F.col("income") / 1000
    return kept.select(
        F.col("id").alias("cid"),
        F.col("gender"),
        F.col("age"),
        F.col("became_member_on"),
        income_k.alias("income"),
        member_month(F.col("became_member_on")).alias("became_member_month"),
        right_closed_band(member_year(F.col("became_member_on")), MEMBER_YEAR_EDGES).alias("became_member_year"),
        right_closed_band(F.col("age"), AGE_EDGES).alias("age_range"),
        right_closed_band(income_k, INCOME_THOUSANDS_EDGES).alias("income_range"),
    )


# Plausibility rules of the profile feed, in report order.
PROFILE_ISSUES = [
    "age_missing_marker",
    "age_over_100",
    "age_null",
    "gender_null",
    "income_null",
    "income_out_of_bands",
    "member_date_invalid",
    "repeated_row",
]


def profile_quality_report(profile: DataFrame) -> DataFrame:
    """Rows of the raw profile failing each rule; every rule appears, 0 when none.

    One aggregation over (distinct row, copies) counts everything in a single
    pass; copies beyond the first of a group are the repeated rows.
    """
    lo, hi = INCOME_THOUSANDS_EDGES[0], INCOME_THOUSANDS_EDGES[-1]
    income_k = F.col("income") / 1000
    groups = profile.groupBy(*profile.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    totals = groups.agg(
        rows_where(F.col("age") == AGE_NOT_GIVEN).alias("age_missing_marker"),
        rows_where((F.col("age") > MAX_AGE) & (F.col("age") != AGE_NOT_GIVEN)).alias("age_over_100"),
        rows_where(F.col("age").isNull()).alias("age_null"),
        rows_where(F.col("gender").isNull()).alias("gender_null"),
        rows_where(F.col("income").isNull()).alias("income_null"),
        rows_where(~((income_k > lo) & (income_k <= hi))).alias("income_out_of_bands"),
        rows_where(~F.coalesce(is_calendar_date(F.col("became_member_on")), F.lit(False))).alias("member_date_invalid"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    stack = ", ".join(f"'{issue}', {issue}" for issue in PROFILE_ISSUES)
    return totals.selectExpr(f"stack({len(PROFILE_ISSUES)}, {stack}) as (issue, rows)")
