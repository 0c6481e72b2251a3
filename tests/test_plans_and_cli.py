"""Physical-plan properties, ANSI independence, and the command line."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

from salescope.operators.clean import clean_customers, clean_transactions
from salescope.operators.enrich import enrich
from salescope.operators.sales import product_leaderboard
from salescope.plans import inputs
from tests.test_leaderboard import CUST_SCHEMA, CUSTOMERS, PURCHASES, TX_SCHEMA

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_plan_is_jvm_only_with_group_limit(spark, sf01):
    df = product_leaderboard(inputs.enriched(spark, sf01))
    df.collect()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters" in plan or "ReadSchema" in plan


def test_forced_broadcast_is_checked_and_used(spark, sf01):
    en = enrich(inputs.cleaned(spark, sf01), clean_customers(inputs.customers(spark, sf01)),
                broadcast=True)
    en.count()
    assert "BroadcastHashJoin" in en._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    big = enrich(inputs.cleaned(spark, sf01), clean_customers(inputs.customers(spark, sf01)),
                 broadcast=True, max_broadcast_bytes=1000)
    assert big.count() == en.count()


def test_ansi_mode_does_not_change_results(spark):
    tx = spark.createDataFrame(PURCHASES + [("T20", "C1", "P1", "Books", "NaN", "2024-02-30")],
                               TX_SCHEMA)
    cu = spark.createDataFrame(CUSTOMERS, CUST_SCHEMA)

    def build():
        return product_leaderboard(enrich(clean_transactions(tx), clean_customers(cu)))

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = build().collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = build().collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on and repr(on) == repr(off)


def _cli(*args, timeout=900):
    return subprocess.run([sys.executable, "-m", "salescope", *args], cwd=REPO,
                          capture_output=True, text=True, timeout=timeout)


def test_scheduled_run_generates_once_and_replaces_output(scratch_dir):
    feeds, out, logs = (os.path.join(scratch_dir, d) for d in ("in", "out", "logs"))
    os.makedirs(logs)
    first = _cli("scheduled", "--input", feeds, "--output", out, "--event-log", logs,
                 "--master", "local[4]")
    assert first.returncode == 0, first.stderr[-2000:]
    made = sorted(glob.glob(os.path.join(feeds, "*", "part-*")))
    assert any("purchase_feed" in p for p in made) and any("customer_feed" in p for p in made)
    stamps = {p: os.path.getmtime(p) for p in made}
    board = sorted(glob.glob(os.path.join(out, "product_leaderboard", "part-*")))
    assert board
    event_files = [p for p in glob.glob(os.path.join(logs, "**", "events_*"), recursive=True)
                   if os.path.isfile(p)]
    assert event_files
    for p in event_files:
        with open(p, "rb") as fh:
            assert fh.read(1) == b"{"  # plain JSON lines, not a compressed stream
    second = _cli("scheduled", "--input", feeds, "--output", out, "--master", "local[4]")
    assert second.returncode == 0, second.stderr[-2000:]
    assert {p: os.path.getmtime(p) for p in made} == stamps


def test_failed_run_exits_with_one(scratch_dir):
    bad = os.path.join(scratch_dir, "customer_feed.parquet")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # a corrupt file made up for the test
    os.makedirs(os.path.join(scratch_dir, "purchase_feed.parquet"))
    run = _cli("job", "product_leaderboard", "--data", scratch_dir, "--output",
               os.path.join(scratch_dir, "out"), "--master", "local[2]")
    assert run.returncode == 1
