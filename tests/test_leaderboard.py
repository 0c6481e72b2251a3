"""The flagship leaderboard and the cleaning and enrichment it builds on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.operators.clean import clean_customers, clean_transactions
from salescope.operators.enrich import enrich
from salescope.operators.sales import product_leaderboard
from salescope.plans import sales as jobs
from tests.compare import assert_same, checked

# Made-up customer and purchase rows for the tests, with NULLs, ties, repeated
# ids, an unknown customer and unparseable amounts and times.
CUSTOMERS = [
    ("C1", "ann lee", "ann@example.com", "USA", "VIP"),
    ("C2", " bo ", "bo@a@b", "USA", "Regular"),
    ("C3", "cy", "no-at-sign", "UK", "New"),
    ("C4", None, "dee@", "UK", "vip"),
    ("C5", "ed", None, None, None),
]
PURCHASES = [
    ("T01", "C1", "P1", "Books", "100.00", "2024-02-29 23:00:00"),
    ("T01", "C1", "P1", "Books", "100.00", "2024-02-29 23:00:00"),
    ("T02", "C1", "P1", "Books", "200.00", "2024-03-01 00:00:00"),
    ("T02", "C2", "P1", "Books", "999.00", "2024-03-02 00:00:00"),
    ("T03", "C2", "P1", "Books", "300.00", "not-a-date"),
    ("T04", "C3", "P2", "Books", "200.00", "2024-03-01 00:00:00"),
    ("T05", "C3", "P2", "Books", "200.00", "2024-03-01 00:00:00"),
    ("T06", "C4", "P2", "Books", "200.00", "2024-03-02 00:00:00"),
    ("T07", "C9", "P1", "Toys", "1000.00", "2024-03-01 00:00:00"),
    ("T08", "C5", "P1", "Toys", "1000.01", "2024-03-01 00:00:00"),
    ("T09", None, "P1", "Toys", "999.99", "2024-03-01 00:00:00"),
    ("T10", "C1", "P3", "Toys", "100.01", "2024-03-03 00:00:00"),
    ("T11", "C1", "P3", "Toys", "5000.01", "2024-03-04 00:00:00"),
    ("T12", "C1", "P3", "Toys", "0", "2024-03-05 00:00:00"),
    ("T13", "C1", "P3", "Toys", "n/a", "2024-03-06 00:00:00"),
    ("T14", "C1", "P3", None, "50.00", "2024-03-07 00:00:00"),
]
CUST_SCHEMA = "customer_id string, customer_name string, email string, country string, segment string"
TX_SCHEMA = ("transaction_id string, customer_id string, product_id string, category string, "
             "amount string, timestamp string")


@pytest.fixture()
def small(spark):
    tx = spark.createDataFrame(PURCHASES, TX_SCHEMA)
    cu = spark.createDataFrame(CUSTOMERS, CUST_SCHEMA)
    return tx, cu


def test_edge_leaderboard(small):
    tx, cu = small
    rows = product_leaderboard(enrich(clean_transactions(tx), clean_customers(cu))).collect()
    got = [(r.category, r.product_id, r.country, r.unique_buyers, r.units_sold, r.total_revenue,
            round(r.avg_price, 2), r.min_price, r.max_price, round(r.price_stddev, 2),
            r.revenue_rank) for r in rows]
    assert got == [
        ("Toys", "P1", None, 2, 3, 3000.00, 1000.00, 999.99, 1000.01, 0.01, 1),
        ("Books", "P1", "USA", 2, 3, 600.00, 200.00, 100.00, 300.00, 100.00, 1),
        ("Books", "P2", "UK", 2, 3, 600.00, 200.00, 200.00, 200.00, 0.00, 2),
    ]


def test_edge_cleaning(small):
    tx, cu = small
    clean = clean_transactions(tx)
    assert clean.count() == 14
    t02 = clean.filter("transaction_id = 'T02'").collect()
    assert [r.amount for r in t02] == [200.0]
    tiers = {r.transaction_id: r.transaction_type for r in clean.collect()}
    assert {k for k, v in tiers.items() if v == "small_value"} == {"T01", "T12", "T13", "T14"}
    assert {k for k, v in tiers.items() if v == "high_value"} == {"T08", "T11"}
    cc = {r.customer_id: r for r in clean_customers(cu).collect()}
    assert [cc[c].email_domain for c in ("C1", "C2", "C3", "C4", "C5")] == \
        ["example.com", "a", None, "", None]
    assert [cc[c].lifecycle_stage for c in ("C1", "C2", "C3", "C4", "C5")] == \
        ["high_value", "active", "at_risk", "at_risk", "at_risk"]
    assert cc["C2"].customer_name_clean == " BO " and cc["C4"].customer_name_clean is None


def test_partition_count_does_not_matter(small):
    tx, cu = small
    a = product_leaderboard(enrich(clean_transactions(tx.repartition(1)), clean_customers(cu)))
    b = product_leaderboard(enrich(clean_transactions(tx.repartition(7)), clean_customers(cu)))
    assert a.collect() == b.collect()


def test_dedup_is_idempotent(small):
    tx, _ = small
    once = clean_transactions(tx)
    raw_again = once.select("transaction_id", "customer_id", "product_id", "category",
                            F.col("amount").cast("string").alias("amount"), "timestamp")
    assert clean_transactions(raw_again).count() == once.count()


@pytest.mark.parametrize("name", ["clean_transactions", "clean_customers",
                                  "product_leaderboard"])
def test_matches_sql(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), checked(name, sf01),
                ordered=name == "product_leaderboard")


def test_enriched_matches_sql(spark, sf01):
    assert_same(jobs.enriched_transactions(spark, sf01), checked("enriched_transactions", sf01))


def test_dedup_combines_a_hot_id_before_the_shuffle(spark):
    # made-up feed where one transaction id holds a third of all rows
    rows = [("HOT", f"C{i % 7}", "P1", "Books", f"{10 + i % 50}.00", "2026-05-01 10:00:00")
            for i in range(3000)]
    rows += [(f"T{i}", "C1", "P2", "Toys", "20.00", "2026-05-02 10:00:00") for i in range(6000)]
    raw = spark.createDataFrame(rows, TX_SCHEMA).repartition(6)
    clean = clean_transactions(raw)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    hot = clean.filter("transaction_id = 'HOT'").collect()
    assert len(hot) == 1 and hot[0].amount == 10.0 and hot[0].customer_id == "C0"
    assert clean.count() == 6001
