"""Running measures against brute-force computations per customer."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.operators.windows import running_percentile, running_total
from salescope.plans import inputs


def _prefix_sets(rows):
    """Per row id: the customer's non-NULL amounts at or before its time
    (NULL times first, equal times together)."""
    by = defaultdict(list)
    for r in rows:
        by[r.customer_id].append(r)
    out = {}
    for group in by.values():
        for r in group:
            s = [x.amount for x in group if x.amount is not None and (
                x.transaction_date is None or
                (r.transaction_date is not None and x.transaction_date <= r.transaction_date))]
            out[(r.transaction_id, r.customer_id, r.transaction_date, r.amount)] = s
    return out


def _key(r):
    return (r.transaction_id, r.customer_id, r.transaction_date, r.amount)


def _sorted_with_nan_last(values):
    return sorted(values, key=lambda v: (math.isnan(v), v))


@pytest.fixture(scope="module")
def enriched_small(spark, data_root):
    import os
    return inputs.enriched(spark, os.path.join(data_root, "sf0.001")).select(
        "transaction_id", "customer_id", "transaction_date", "amount").cache()


@pytest.mark.parametrize("slices", [None, 1, 40])
def test_running_total_brute_force(enriched_small, slices):
    got = running_total(enriched_small, slices=slices).collect()
    assert len(got) == enriched_small.count()
    sets = _prefix_sets(got)
    for r in got:
        s = [v for v in sets[_key(r)]]
        expected = round(sum(s), 2) if s else None
        if expected is None:
            assert r.running_total is None
        elif math.isnan(expected):
            assert math.isnan(r.running_total)
        else:
            assert abs(r.running_total - expected) < 1e-6


@pytest.mark.parametrize("slices", [None, 1, 40])
def test_running_percentile_is_exact_for_short_histories(enriched_small, slices):
    got = running_percentile(enriched_small, slices=slices).collect()
    sets = _prefix_sets(got)
    assert len(got) == enriched_small.count()
    for r in got:
        s = _sorted_with_nan_last(sets[_key(r)])
        expected = s[math.ceil(round(0.9 * len(s), 6)) - 1] if s else None
        assert r.percentile_90 == expected or math.isnan(r.percentile_90) and math.isnan(expected)


def test_running_percentile_of_one_long_history(spark):
    # one made-up customer whose amounts drift upwards, over many slices
    n = 60_000
    rows = spark.range(n).select(
        F.lit("C").alias("customer_id"), F.timestamp_seconds("id").alias("transaction_date"),
        (F.col("id") / 100 + F.rand(1) * 1000).alias("amount"))
    got = running_percentile(rows, slices=30).orderBy("transaction_date").toPandas()
    amounts = got["amount"].to_numpy()
    for i in [*range(0, 3000, 7), *range(3000, n, 997)]:
        rank = int((amounts[:i + 1] <= got["percentile_90"][i]).sum())
        off = abs(rank - math.ceil(round(0.9 * (i + 1), 6)))
        assert off <= (0 if i < 2000 else math.ceil(0.001 * (i + 1)))


def test_undated_rows_of_one_customer_fill_many_slices(spark):
    # made-up purchases: most of one customer's have no date
    rows = spark.range(4000).select(
        F.when(F.col("id") % 9 == 0, "B").otherwise("A").alias("customer_id"),
        F.when(F.col("id") >= 3600, F.timestamp_seconds("id")).alias("transaction_date"),
        F.lit(1.0).alias("amount"), "id")
    got = running_total(rows, slices=12)
    undated = got.where("transaction_date is null").groupBy("customer_id").agg(
        F.min("running_total"), F.max("running_total"), F.count("*"))
    assert {tuple(r) for r in undated.collect()} == {("A", 3200, 3200, 3200), ("B", 400, 400, 400)}
    assert got.agg(F.max("running_total")).first()[0] == rows.where("customer_id = 'A'").count()
