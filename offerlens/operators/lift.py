"""What an offer adds to spending: customers it was sent to against those that wave left out.

Every wave of offers leaves most customers out.  Their spending over the same
hours is what the recipients would roughly have spent anyway, so the difference
of the two means estimates the offer's effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.money import MONEY_TYPE, money_sum
from offerlens.operators.events import RECEIVED, TRANSACTION
from offerlens.operators.timeline import by_customer


def hours_of_windows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every hour of every window ``[wave_time, wave_time + duration_hour]`` of an offer that was sent.

    At most one row per wave, duration of the catalog and hour of the window,
    which the test's length bounds however many customers take part.
    """
    sent = log.where(F.col("event") == RECEIVED).select(F.col("time").alias("wave_time"), "offer").distinct()
    windows = sent.join(catalog, "offer").select("wave_time", F.col("duration_hour").alias("window_hours")).distinct()
    return windows.withColumn("hour", F.explode(F.sequence("wave_time", F.floor(F.col("wave_time") + F.col("window_hours")))))


def receipts_and_spend(log: DataFrame, people: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each customer's receipts, and what they spent in each window of a wave, if anything.

    A receipt has the spend of its own window as well.  ``reached`` says whether
    the customer got any offer of that wave, and is counted by ``first`` once per
    customer and wave.  The log is shuffled once, by customer.
    """
    received = F.col("event") == RECEIVED
    rows = by_customer(log.where(F.col("event").isin(RECEIVED, TRANSACTION)).select(
        "cid", "event", "time", F.when(received, F.col("offer")).alias("offer"), F.when(~received, F.col("amount").cast(MONEY_TYPE)).alias("amount")),
        150_000, merge={"amount": F.sum})
    hourly = rows.withColumn("amount", F.col("amount").cast("double")).join(people, "cid")
    placed = hourly.join(F.broadcast(hours_of_windows(log, catalog)), F.when(~received, F.col("time")) == F.col("hour"), "left") \
        .join(catalog, "offer", "left").where(received | F.col("wave_time").isNotNull())
    window = ["cid", "segment", "wave_time", "duration_hour"]
    spent = placed.select("cid", "segment", "event", "offer", "offer_type", "amount", F.when(received, F.col("time")).otherwise(F.col("wave_time")).alias("wave_time"),
                          F.when(received, F.col("duration_hour")).otherwise(F.col("window_hours")).alias("duration_hour")) \
        .groupBy(*window, "event", "offer", "offer_type").agg(money_sum(F.col("amount")).alias("spend"))
    wave = Window.partitionBy("cid", "segment", "wave_time")
    return spent.withColumn("spend", F.max("spend").over(Window.partitionBy(*window))) \
        .withColumns({"reached": F.max(received).over(wave), "first": F.row_number().over(wave.orderBy(~received)) == 1})


def _mean_variance(prefix: str) -> Column:
    """The variance of a group's mean; NULL below two customers."""
    n, total, squares = F.col(prefix), F.col(f"{prefix}_sum"), F.col(f"{prefix}_squares")
    return F.when(n >= 2, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1) / n)


def wave_lift(log: DataFrame, customers: DataFrame, offers: DataFrame, segment: Column | None = None) -> DataFrame:
    """Per wave, catalog offer and segment: both groups' size and mean spend, their difference and its standard error.

    ``segment`` is an expression over ``customers`` that is never NULL; without
    it all customers are one segment.  Customers who spent nothing count with
    0 but are never listed per wave: the control group's size is all customers
    less the wave's recipients, and only purchases contribute to its sums.
    """
    people = customers.select("cid", (F.lit("all") if segment is None else segment).alias("segment"))
    catalog = offers.select(F.col("offerid").alias("offer"), "offer_type", "duration_hour")
    rows = receipts_and_spend(log, people, catalog)
    received = F.col("event") == RECEIVED
    counts = received | ~F.col("reached")  # Recipients' spending is no part of the control group's.
    # One row per offer and wave, and one per window for the control group: few, however many customers take part.
    sums = rows.groupBy("segment", "wave_time", "duration_hour", "event", "offer", "offer_type").agg(
        F.count(F.lit(1)).alias("treated"), F.count_if(received & F.col("first")).alias("reached"),
        F.coalesce(money_sum(F.when(counts, F.col("spend"))), F.lit(0.0)).alias("treated_sum"),
        F.coalesce(F.sum(F.when(counts, F.col("spend") * F.col("spend"))), F.lit(0.0)).alias("treated_squares"))
    wave, window = Window.partitionBy("segment", "wave_time"), Window.partitionBy("segment", "wave_time", "duration_hour")
    control = lambda name: F.coalesce(F.max(F.when(~received, F.col(f"treated_{name}"))).over(window), F.lit(0.0))
    sizes = people.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    both = sums.withColumns({"reached": F.sum("reached").over(wave), "control_sum": control("sum"), "control_squares": control("squares")}) \
        .where(received & F.col("duration_hour").isNotNull()).join(sizes, "segment").withColumn("control", F.col("size") - F.col("reached"))
    treated_spend = F.col("treated_sum") / F.col("treated")
    control_spend = F.try_divide(F.col("control_sum"), F.col("control"))
    return both.select("segment", "wave_time", "offer", "offer_type", "treated", "control", treated_spend.alias("treated_spend"),
                       control_spend.alias("control_spend"), (treated_spend - control_spend).alias("lift"),
                       F.sqrt(_mean_variance("treated") + _mean_variance("control")).alias("lift_error"))
