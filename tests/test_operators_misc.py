"""Library operators that the named jobs do not exercise directly."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from salescope.operators.customers import distribution, preview
from salescope.operators.enrich import enrich_many
from salescope.operators.sales import conditional_sums, high_value_ratio
from salescope.sources.sinks import write_output


def test_single_file_output(spark, scratch_dir):
    df = spark.range(1000).repartition(7)
    path = write_output(df, scratch_dir, "small")
    assert len(glob.glob(os.path.join(path, "part-*.parquet"))) == 1
    assert spark.read.parquet(path).count() == 1000


def test_distribution_with_buckets(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 9, 10, 11, 25)] + [(None,)], "v double")
    got = {r.value: (r.rows, r.share) for r in distribution(df, "v", 10.0).collect()}
    assert got[0.0][0] == 3 and got[10.0][0] == 2 and got[20.0][0] == 1 and got[None][0] == 1
    assert abs(sum(share for _, share in got.values()) - 1.0) < 1e-12


def test_preview_orders_before_limiting(spark):
    df = spark.range(100).withColumn("k", (F.col("id") * 37) % 100)
    assert [r.k for r in preview(df, [F.col("k").desc()], 3).collect()] == [99, 98, 97]


def test_enrich_many_chains_joins(spark):
    # made-up fact and dimension rows for the test
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, code string")
    dim1 = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    dim2 = spark.createDataFrame([("a", 10)], "code string, weight int")
    out = enrich_many(fact, [(dim1, "id", "left"), (dim2, "code", "left")]).orderBy("id")
    assert [(r.id, r.name, r.weight) for r in out.collect()] == [(1, "x", 10), (2, "y", None),
                                                                 (3, None, None)]


def test_conditional_sums_and_grouped_ratio(spark):
    df = spark.createDataFrame([("A", 5.0, "high_value"), ("A", 2.0, "small_value"),
                                ("B", None, "small_value")],
                               "k string, amount double, transaction_type string")
    sums = {r.k: r for r in conditional_sums(df, ["k"], "amount", {
        "hi": F.col("transaction_type") == "high_value",
        "lo": F.col("transaction_type") == "small_value"}).collect()}
    assert (sums["A"].hi, sums["A"].lo, sums["B"].hi, sums["B"].lo) == (5.0, 2.0, None, None)
    ratios = {r.k: r.high_value_ratio for r in high_value_ratio(df, ["k"]).collect()}
    assert ratios == {"A": 0.5, "B": 0.0}
