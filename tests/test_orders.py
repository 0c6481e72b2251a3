"""Subtotals and stored tables.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators import clean, levels, orders
from salescope.sources.buckets import open_by_key, store_by_key


def test_null_groups_differ_from_subtotals(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, None, 4)], "p string, q string, n int")
    found = levels.by_levels(rows, {"both": ["p", "q"], "one": ["p"], "all": []}, n=F.sum("n"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("both", "a", None, 1), ("both", "a", "x", 2), ("both", None, None, 4),
        ("one", "a", None, 3), ("one", None, None, 4), ("all", None, None, 7)], key=str)
    assert levels.by_levels(rows.limit(0), {"all": [], "one": ["p"]}, n=F.sum("n")).count() == 0


def test_returns_of_a_large_table_are_added_up_in_parts(spark, monkeypatch):
    number = F.col("id")
    lines = spark.range(1000).select(
        F.when(number % 9 > 0, number % 9).alias("l_suppkey"), (number % 400).alias("l_partkey"),
        F.when(number % 3 == 0, "R").otherwise("N").alias("l_returnflag"))
    suppliers = spark.range(1, 8).select(number.alias("s_suppkey"), (number % 3).alias("s_nationkey"))
    nations = spark.createDataFrame([(0, "x", 0), (1, "y", 1)], "n_nationkey long, n_name string, n_regionkey long")
    regions = spark.createDataFrame([(0, "r")], "r_regionkey long, r_name string")

    def report():
        return levels.supplier_returns(lines, suppliers, nations, regions)

    whole = sorted(map(str, report().collect()))
    monkeypatch.setattr(clean, "LARGE_BYTES", 0)
    monkeypatch.setattr(clean, "PART_ROWS", 20)
    found = report()
    assert "RepartitionByExpression [l_suppkey" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, found.collect())) == whole


def test_tables_stored_by_key_join_without_a_shuffle(spark, scratch_dir):
    made = spark.range(50).select(F.col("id").alias("o_orderkey"), (F.col("id") % 7).alias("o_custkey"))
    lines = spark.range(10, 300).select(
        (F.col("id") % 60).alias("l_orderkey"), F.lit("F").alias("l_linestatus"),
        F.lit(2.0).alias("l_quantity"), F.lit("2026-01-02 00:00:00Z").cast("timestamp").alias("l_shipdate"))
    expected = sorted(map(tuple, orders.order_fulfilment(made, lines).collect()))
    store_by_key(made, scratch_dir, "orders", "o_orderkey", 4)
    store_by_key(lines, scratch_dir, "lines", "l_orderkey", 4)
    # Opened again from the folders alone, as another session would.
    report = orders.order_fulfilment(open_by_key(spark, scratch_dir, "orders"),
                                     open_by_key(spark, scratch_dir, "lines"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, report.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
