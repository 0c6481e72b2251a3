"""Shopping sessions: purchases of one customer with no long pause between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from salescope.functions import money

GAP = timedelta(minutes=30)


def merge_sessions(sessions: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Join sessions of a customer that lie at most ``gap`` apart or overlap."""
    customer = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(customer.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > so_far + F.lit(gap), F.lit(True))
    numbered = sessions.withColumn("_starts", starts.cast("int")).withColumn(
        "_number", F.sum("_starts").over(customer))
    return numbered.groupBy("customer_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("purchases").alias("purchases"), F.sum("_sum").alias("_sum")).drop("_number")


def sessions(purchases: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Sessions of the purchases that have a customer and a time.

    Purchases within one bin as wide as the gap are always of one session.  They are added
    up first, so the largest customer brings a row for each such bin, not for each purchase.
    """
    width = int(gap / timedelta(microseconds=1))
    times = F.unix_micros("transaction_date")
    bins = (purchases.where("customer_id is not null and transaction_date is not null")
            .groupBy("customer_id", F.floor(times / F.lit(max(width, 1))).alias("_bin"))
            .agg(F.min("transaction_date").alias("session_start"),
                 F.max("transaction_date").alias("session_end"),
                 F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("_sum")).drop("_bin"))
    return merge_sessions(bins, gap)


def report(found: DataFrame) -> DataFrame:
    """Sessions with their revenue rounded to cents."""
    return found.select("customer_id", "session_start", "session_end", "purchases",
                        money("_sum").alias("revenue"))
