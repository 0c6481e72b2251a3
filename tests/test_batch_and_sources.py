"""Approximate jobs, multi-output runs, the generator, CSV and event logs."""

from __future__ import annotations

import math
import os
import subprocess
import sys

from pyspark.sql import functions as F

from salescope.operators import runhealth, runlog, sales, sketches
from salescope.plans import batch, estimates, inputs, runs
from salescope.sources.eventlog import cut_off_lines, read_event_logs, read_executor_events
from salescope.sources.feeds import load_table, read_csv
from salescope.sources.sinks import write_csv
from salescope.sources.synth import generate_customers, generate_transactions


def test_unique_buyer_estimates_within_tolerance(spark, sf01):
    est = estimates.approx_unique_buyers(spark, sf01)
    en = sales.leaderboard_input(inputs.enriched(spark, sf01))
    exact = en.groupBy(*sales.LEADERBOARD_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"))
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in sales.LEADERBOARD_KEYS])
    rows = joined.select("units_sold", "n", "unique_buyers_estimate", "c").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r.units_sold == r.n
        assert abs(r.unique_buyers_estimate - r.c) <= max(2, 0.15 * r.c)


def _rank_ok(values, v, q, tol_frac):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= math.ceil(tol_frac * n) for r in ranks)


def test_amount_quantiles_rank_error(spark, sf01):
    got = {r.category: r for r in estimates.amount_quantiles_by_category(spark, sf01).collect()}
    clean = inputs.cleaned(spark, sf01).filter(
        F.col("category").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
    values = {}
    for r in clean.select("category", "amount").collect():
        values.setdefault(r.category, []).append(r.amount)
    assert set(got) == set(values)
    for cat, vs in values.items():
        assert got[cat].rows == len(vs)
        for q, col in zip(sketches.QUARTILES, ("p25", "p50", "p75", "p90", "p99")):
            assert _rank_ok(vs, getattr(got[cat], col), q, 0.001), (cat, col)


def test_task_duration_quantiles_rank_error(spark, sf01):
    got = runs.task_duration_quantiles(spark, sf01).collect()
    tasks = runs.task_events(spark, sf01).filter(F.col("run_ms").isNotNull()).collect()
    by = {}
    for t in tasks:
        by.setdefault((t.app_id, t.stage_id, t.stage_attempt), []).append(t.run_ms)
    assert len(got) == len(by)
    for g in got:
        vs = by[(g.app_id, g.stage_id, g.stage_attempt)]
        assert g.tasks == len(vs)
        for q, v in ((0.5, g.p50_ms), (0.9, g.p90_ms), (0.99, g.p99_ms)):
            assert _rank_ok(vs, v, q, 0.01)


def test_heavy_hitters(spark, sf01):
    got = {r.customer_id: r for r in estimates.heavy_hitter_customers(spark, sf01).collect()}
    clean = inputs.cleaned(spark, sf01)
    n = clean.count()
    counts = {r.customer_id: r["count"] for r in clean.groupBy("customer_id").count().collect()
              if r.customer_id is not None}
    must = {c for c, f in counts.items() if f >= 0.01 * n}
    assert must <= set(got)
    for c, r in got.items():
        assert counts[c] >= 0.009 * n and abs(r.estimated_rows - counts[c]) <= 0.001 * n


def test_monthly_active_buyers_within_tolerance(spark, sf01):
    got = {(r.year, r.month): r for r in estimates.monthly_active_buyers(spark, sf01).collect()}
    clean = inputs.cleaned(spark, sf01).filter(F.col("customer_id").isNotNull()
                                               & F.col("transaction_date").isNotNull())
    exact = clean.groupBy("year", "month").agg(F.count_distinct("customer_id").alias("c"),
                                                F.count_distinct("day").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.year, r.month)]
        assert abs(g.active_buyers_estimate - r.c) <= max(2, 0.05 * r.c)
        assert g.days_with_sales == r.d


def test_report_fanout_reads_back(spark, sf01, scratch_dir):
    manifest = {r.output_name: r.row_count
                for r in batch.write_report_set(spark, sf01, scratch_dir).collect()}
    assert len(manifest) == 7
    assert manifest["enriched_transactions"] == inputs.enriched(spark, sf01).count()
    expected = {"customer_aggregations": sales.by_customer,
                "daily_revenue": sales.daily_revenue, "product_analytics": sales.product_analytics}
    en = inputs.enriched(spark, sf01)
    for name, build in expected.items():
        back = spark.read.parquet(os.path.join(scratch_dir, name))
        direct = build(en)
        assert back.schema.simpleString() == direct.schema.simpleString()
        assert manifest[name] == direct.count()
        assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_generator_is_partition_independent(spark):
    a = generate_transactions(spark, n=2000, n_customers=50).repartition(1).collect()
    b = generate_transactions(spark, n=2000, n_customers=50).repartition(5).collect()
    assert sorted(a) == sorted(b)
    amounts = [float(r.amount) for r in a]
    assert min(amounts) >= 10 and max(amounts) <= 5000
    cust = generate_customers(spark, n=50).collect()
    assert {r.customer_id for r in cust} >= {r.customer_id for r in a}


def test_csv_round_trip_keeps_spaces(spark, scratch_dir):
    # made-up rows for the test, with padded and empty text
    df = spark.createDataFrame([(" a ", ""), (None, "b")], "x string, y string")
    path = write_csv(df, os.path.join(scratch_dir, "t.csv"))
    back = read_csv(spark, path).collect()
    # Spaces survive; an empty field reads back as NULL, as the feeds define it.
    assert sorted(back, key=str) == sorted([(" a ", None), (None, "b")], key=str)


def test_scheduled_run_uses_existing_inputs(spark, scratch_dir):
    cu = generate_customers(spark, n=30)
    tx = generate_transactions(spark, n=3000, n_customers=30)
    write_csv(cu, os.path.join(scratch_dir, "customer_feed.csv"))
    write_csv(tx, os.path.join(scratch_dir, "purchase_feed.csv"))
    assert batch.ensure_inputs(spark, scratch_dir) is False
    out = os.path.join(scratch_dir, "out")
    first = batch.run_scheduled(spark, scratch_dir, out).collect()
    again = batch.run_scheduled(spark, scratch_dir, out).collect()
    assert first == again and 0 < len(first) <= 200
    assert load_table(spark, scratch_dir, "purchase_feed").count() == 3000


def test_event_log_round_trip(spark, scratch_dir):
    script = (
        "import sys\n"
        "from salescope.session import build_session\n"
        "s = build_session('logged-run', 'local[2]', sys.argv[1])\n"
        "s.range(2000).selectExpr('id % 5 as k').groupBy('k').count().collect()\n"
        "s.stop()\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", script, scratch_dir], check=True, cwd=repo,
                   capture_output=True, timeout=300)
    lines = read_event_logs(spark, scratch_dir)
    tasks = runlog.task_events(lines)
    summary = runlog.run_summary(lines, tasks).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s.app_name == "logged-run" and s.completed and s.tasks > 0
    assert s.tasks == tasks.count() and s.success_rate == 100.0
    assert lines.agg(F.max("line_no")).collect()[0][0] == lines.count()


def test_lines_of_a_log_read_in_splits_are_numbered_in_order(spark, tmp_path):
    # a made-up log whose stage ids are its line numbers
    for name in ("app-1", "app-2.inprogress"):
        (tmp_path / name).write_text("".join(
            f'{{"Event":"SparkListenerStageExecutorMetrics","Stage ID":{i}}}\n'
            for i in range(1, 501)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = read_event_logs(spark, str(tmp_path))
        assert lines.select("log_path").rdd.getNumPartitions() > 2
        assert lines.where("line_no = stage_id").count() == lines.count() == 1000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_executor_losses_are_read_from_logs(spark, tmp_path):
    # Made-up lines in the form Spark logs them: a loss, an idle removal, a task that died
    # with the lost executor, a fetch that failed because of it, and half a line.
    end = ('{"Event":"SparkListenerTaskEnd","Stage ID":2,"Stage Attempt ID":0,"Task End Reason":%s,'
           '"Task Info":{"Task ID":7,"Attempt":0,"Launch Time":10,"Executor ID":"1","Host":"a","Finish Time":30}}')
    lines = [
        '{"Event":"SparkListenerApplicationStart","App Name":"nightly","App ID":"app-1","Timestamp":1}',
        '{"Event":"SparkListenerExecutorAdded","Timestamp":2,"Executor ID":"1","Executor Info":{"Host":"a"}}',
        '{"Event":"SparkListenerExecutorRemoved","Timestamp":20,"Executor ID":"1","Removed Reason":"Container killed"}',
        '{"Event":"SparkListenerExecutorRemoved","Timestamp":25,"Executor ID":"2",'
        '"Removed Reason":"Executor killed by driver."}',
        end % '{"Reason":"ExecutorLostFailure","Executor ID":"1","Loss Reason":"gone"}',
        end % '{"Reason":"FetchFailed","Block Manager Address":{"Executor ID":"1","Host":"a","Port":1}}',
        '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Stage ID":1,"Stage Attempt ID":1,"Number of Tasks":4}}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":']
    (tmp_path / "app-1.inprogress").write_text("\n".join(lines))
    events = read_executor_events(spark, str(tmp_path))
    assert [tuple(r) for r in runhealth.executor_loss_impact(events).collect()] == [
        ("app-1", "nightly", 1, 1, 1, 1, 4)]
    found = runhealth.tasks_at_executor_loss(events).select("lost_ms", "task_id", "on_lost_executor")
    assert [tuple(r) for r in found.collect()] == [(20, 7, True)] * 2
    assert read_event_logs(spark, str(tmp_path)).count() == events.count() == 7
    assert [(r.line_no, r.text) for r in cut_off_lines(spark, str(tmp_path)).collect()] == [(8, lines[7])]
