"""Data-quality checks that have no plain-SQL statement, checked against
brute-force counts and small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators import quality as q
from salescope.plans import inputs
from salescope.plans import quality as jobs
from tests.test_leaderboard import CUST_SCHEMA, CUSTOMERS, PURCHASES, TX_SCHEMA


def test_rule_check_matches_filters(spark, sf01):
    got = {r.rule_id: r for r in jobs.rule_check(spark, sf01).collect()}
    rules = inputs.quality_rules(spark, sf01).collect()
    tables = {"purchase_feed": inputs.cleaned(spark, sf01),
              "customer_feed": inputs.cleaned_customers(spark, sf01)}
    assert set(got) == {r.rule_id for r in rules}
    for r in rules:
        df = tables[r.table_name]
        rows, passed = df.count(), df.filter(F.expr(r.rule)).count()
        g = got[r.rule_id]
        assert (g.rows, g.passed) == (rows, passed)
        assert abs(g.pass_rate - passed / rows) < 1e-12
        assert g.alert == (passed / rows < r.alert_threshold)


def test_rule_that_does_not_compile(spark):
    # made-up table and rules for the test; the second rule names a missing column
    df = spark.createDataFrame([(1,), (None,)], "a int")
    rules = spark.createDataFrame([(1, "t", "a", "a > 0", 0.9), (2, "t", "b", "b > 0", 0.9)],
                                  "rule_id int, table_name string, field string, rule string, "
                                  "alert_threshold double")
    got = {r.rule_id: r for r in q.check_rules({"t": df}, rules).collect()}
    assert (got[1].rows, got[1].passed, got[1].alert) == (2, 1, True)
    assert got[2].passed is None and got[2].alert is None


def test_rows_whose_cast_fails_do_not_pass(spark):
    # made-up rows and rule for the test
    df = spark.createDataFrame([("5",), ("-5",), ("five",), (None,)], "a string")
    rules = spark.createDataFrame([(1, "t", "a", "cast(a as int) > 0", 0.9)],
                                  "rule_id int, table_name string, field string, rule string, "
                                  "alert_threshold double")
    got = q.check_rules({"t": df}, rules).collect()
    assert [(r.rows, r.passed) for r in got] == [(4, 1)]


def test_checks_read_declared_columns_only(spark, sf01):
    for job, columns in ((jobs.type_validation, "amount:string,timestamp:string"),
                         (jobs.range_validation, "amount:string")):
        plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert f"ReadSchema: struct<{columns}>" in plan


def test_quality_alerts_are_the_union(spark, sf01):
    alerts = jobs.quality_alerts(spark, sf01).collect()
    steps = jobs.step_counts(spark, sf01).filter("loss_pct > 5").count()
    rules = jobs.rule_check(spark, sf01).filter("alert").count()
    kinds = [a.alert_type for a in alerts]
    assert kinds.count("data_loss") == steps
    assert kinds.count("rule") == rules
    assert all(a.subject.split(".")[0] in ("purchase_feed", "customer_feed")
               for a in alerts if a.alert_type == "null_rate")


def test_edge_completeness_and_score(spark):
    tx = spark.createDataFrame(PURCHASES, TX_SCHEMA)
    cu = spark.createDataFrame(CUSTOMERS, CUST_SCHEMA)
    from salescope.operators.clean import clean_transactions
    counts = q.step_counts([("load", tx), ("dedup", clean_transactions(tx))])
    dedup = [r for r in q.completeness(counts).collect() if r.step == "dedup"][0]
    assert (dedup.completeness, dedup.status) == (87.5, "Failed")
    # a made-up spec row for the test: amounts from 10 to 5000
    specs = spark.createDataFrame([("purchase_feed", "amount", "double", True, False, 10.0, 5000.0)],
                                  "table_name string, field string, declared_type string, "
                                  "required boolean, is_key boolean, min_value double, "
                                  "max_value double")
    score = q.quality_score(tx, specs).collect()[0]
    # two surplus copies (T01, T02), T03 bad time, T09 no customer, T11-T13 amounts, T14 no category
    assert (score.rows, score.rows_with_issues, score.score, score.band) == (16, 8, 50.0, "Poor")
    unmatched = sorted(r.transaction_id for r in q.unmatched(clean_transactions(tx), cu).collect())
    assert unmatched == ["T07", "T09"]


def test_quarantine_partitions_the_raw_rows(spark, sf01, scratch_dir):
    bad = jobs.quarantine(spark, sf01, scratch_dir)
    valid = spark.read.parquet(f"{scratch_dir}/valid_purchases")
    assert valid.count() + bad.count() == inputs.purchases(spark, sf01).count()
    assert valid.select("transaction_id").distinct().count() == valid.count()
