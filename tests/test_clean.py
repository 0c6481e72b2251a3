"""Cleaning of large feeds: tasks of a bounded size, the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators import clean, quality


def _purchases(spark):
    """Purchases made up for the test: most ids come once or twice, one and NULL very often."""
    number = F.col("id")
    name = F.when(number % 5 == 0, F.lit(None)).when(number % 5 == 1, "again").otherwise(
        F.concat(F.lit("T"), F.floor(number / 4)))
    return spark.range(2000).select(
        name.alias("transaction_id"), F.concat(F.lit("C"), number % 7).alias("customer_id"),
        F.lit("P").alias("product_id"), F.lit("Books").alias("category"),
        (number * 7919 % 1000).cast("string").alias("amount"), F.lit("2026-01-02").alias("timestamp"))


def test_large_feeds_are_grouped_in_parts_with_the_same_result(spark, monkeypatch):
    raw = _purchases(spark)

    def results():
        profile = quality.duplicate_profile(raw, "purchase_feed", ["transaction_id"])
        return [sorted(map(str, df.collect())) for df in (clean.clean_transactions(raw), profile)]

    whole = results()
    monkeypatch.setattr(clean, "LARGE_BYTES", 0)
    for rows in (100, 10_000):
        monkeypatch.setattr(clean, "PART_ROWS", rows)
        assert results() == whole


def test_tasks_of_a_large_feed_do_not_grow_with_it(spark, monkeypatch):
    monkeypatch.setattr(clean, "LARGE_BYTES", 0)
    monkeypatch.setattr(clean, "PART_ROWS", 20)
    once = spark.range(2000).select(F.col("id").cast("string").alias("key"))
    found = clean.group_rows(once, ["key"], F.count(F.lit(1)).alias("rows"))
    assert found.rdd.getNumPartitions() == 100
