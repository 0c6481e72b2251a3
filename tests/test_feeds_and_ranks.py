"""Feeds given as URIs, and ranks and percentiles over many rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.functions import parse_amount
from salescope.operators.sales import product_analytics
from salescope.operators.windows import running_percentile
from salescope.plans import batch
from salescope.sources.feeds import load_table
from salescope.sources.sinks import write_csv


@pytest.fixture()
def small_feeds(monkeypatch):
    """Generated feeds of a few rows, so that a test need not make millions."""
    for name in ("generate_customers", "generate_transactions"):
        monkeypatch.setattr(batch, name, lambda spark: spark.range(3).select(
            F.lit("made").alias("customer_id")))


def test_existing_feeds_at_a_uri_stay(spark, scratch_dir, small_feeds):
    root = f"file://{scratch_dir}"
    mine = spark.range(1).select(F.lit("mine").alias("customer_id"))
    write_csv(mine, f"{root}/customer_feed.csv")
    assert batch.ensure_inputs(spark, root)
    assert load_table(spark, root, "customer_feed").collect() == [("mine",)]
    assert load_table(spark, root, "purchase_feed").count() == 3
    assert not batch.ensure_inputs(spark, root)


def test_unpublished_feeds_are_made_again(spark, scratch_dir, small_feeds):
    for feed in ("customer_feed", "purchase_feed"):
        os.makedirs(f"{scratch_dir}/{feed}.csv/_temporary/0")
    assert batch.ensure_inputs(spark, scratch_dir)
    assert load_table(spark, scratch_dir, "customer_feed").count() == 3


def test_data_beside_an_unfinished_write_is_not_replaced(spark, scratch_dir, small_feeds):
    os.makedirs(f"{scratch_dir}/customer_feed.csv/_temporary/0")
    with open(f"{scratch_dir}/customer_feed.csv/part-0.csv", "w", encoding="utf-8") as file:
        file.write("customer_id\nmine\n")
    with pytest.raises(RuntimeError, match="unfinished"):
        batch.ensure_inputs(spark, scratch_dir)
    assert os.path.exists(f"{scratch_dir}/customer_feed.csv/part-0.csv")


def test_ranks_of_many_products_equal_one_window(spark):
    sales = spark.range(100_000).select(
        F.concat(F.lit("P"), "id").alias("product_id"), F.lit("c").alias("category"),
        (F.pmod(F.xxhash64("id"), F.lit(40_000)) + 1).cast("double").alias("amount"),
        F.col("id").cast("string").alias("customer_id"),
        F.timestamp_seconds("id").alias("transaction_date"))
    found = product_analytics(sales)
    order = Window.orderBy(F.desc("revenue"))
    checked = found.withColumn("expected", F.dense_rank().over(order))
    ranks = [c for c in found.columns if "rank" in c or "row" in c or "number" in c]
    numbers = found.select(*ranks).toPandas()
    assert any(sorted(numbers[c]) == list(range(1, 100_001)) for c in ranks)
    assert any(checked.where(F.col(c) != F.col("expected")).isEmpty() for c in ranks)


def test_running_percentile_is_exact_up_to_1000_values(spark):
    rows = spark.range(1000).select(
        F.lit("c").alias("customer_id"), F.timestamp_seconds("id").alias("transaction_date"),
        F.pmod(F.xxhash64("id"), F.lit(10_007)).cast("double").alias("amount"))
    found = running_percentile(rows).orderBy("transaction_date").collect()
    values = [r.amount for r in found]
    for n, row in enumerate(found, 1):
        assert row.percentile_90 == sorted(values[:n])[math.ceil(0.9 * n - 1e-9) - 1]


def test_number_followed_by_a_line_break_is_no_amount(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "amount string")
    assert [r[0] for r in rows.select(parse_amount("amount")).collect()] == [12.0, None]
