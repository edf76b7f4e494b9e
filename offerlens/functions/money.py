"""Exact sums and means of money amounts.

Floating-point addition depends on the order of the terms, and Spark's order
depends on partitioning, so a double sum can differ in its last bit from run
to run -- enough to turn a spend ratio of exactly 1 into 0.9999999999999999.
Amounts are therefore summed as decimals (exact for amounts with up to six
decimal places) and only the total is turned back into a double.  Means are
the exact total divided by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,6)"


def money_sum(amount: Column) -> Column:
    """Sum of ``amount`` computed exactly, as a double; NULL when no value."""
    return F.sum(amount.cast(MONEY_TYPE)).cast("double")


def money_avg(amount: Column) -> Column:
    """Mean of the non-NULL values of ``amount`` from the exact sum, as a double."""
    return F.try_divide(F.sum(amount.cast(MONEY_TYPE)).cast("double"), F.count(amount).cast("double"))
