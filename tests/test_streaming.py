"""Streaming jobs agree with their batch counterparts, and a stopped job
resumes from its checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from salescope.functions import money, utc_date
from salescope.operators import clean, runlog
from salescope.operators.clean import CLEAN_TRANSACTION_COLUMNS, parse_transactions
from salescope.plans import inputs, streams
from salescope.streaming import purchases
from salescope.streaming import runlog as runlog_stream


def _first_arrivals(raw):
    order = F.struct("_f", "_r", *[F.col(c) for c in raw.columns if not c.startswith("_")])
    cols = [c for c in raw.columns if not c.startswith("_")]
    first = raw.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id") \
               .agg(F.min(order).alias("x"))
    return parse_transactions(first.select(*[F.col(f"x.{c}").alias(c) for c in cols])) \
        .select(*CLEAN_TRANSACTION_COLUMNS)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_jobs_match_batch(spark, sf01):
    got = streams.stream_clean_transactions(spark, sf01)
    raw = spark.read.parquet(os.path.join(sf01, "purchase_feed.parquet")) \
               .withColumn("_f", F.lit(0)).withColumn("_r", F.col("_metadata.row_index"))
    _same(got, _first_arrivals(raw))

    days = streams.stream_daily_revenue(spark, sf01)
    expected = (got.filter(F.col("transaction_date").isNotNull())
                   .groupBy(utc_date("transaction_date").alias("date"))
                   .agg(F.count(F.lit(1)).alias("transactions"), money(F.sum("amount")).alias("revenue")))
    _same(days, expected)

    spend = streams.stream_customer_spend(spark, sf01)
    expected = (got.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("transactions"),
                        money(F.sum("amount")).alias("total_amount"),
                        F.max("transaction_date").alias("last_purchase")))
    _same(spend, expected)

    # A second run finds nothing new and leaves every result unchanged.
    _same(streams.stream_daily_revenue(spark, sf01), days)


@pytest.mark.parametrize("most", [10, 0])
def test_only_repeated_ids_of_a_large_batch_are_shuffled(spark, scratch_dir, monkeypatch, most):
    monkeypatch.setattr(clean, "LARGE_BYTES", 0)
    monkeypatch.setattr(purchases, "SEARCH_BYTES", 0)
    monkeypatch.setattr(purchases, "REPEATED_IDS", most)
    # Made-up purchases in two files: T0 comes twice in the first and once more in the second.
    files = []
    for f in range(2):
        ids = [*[f"F{f}-{i}" for i in range(50)], "T0", *["T0"] * (1 - f), None]
        rows = [(t, f"c{f}", f"p{i}", "Food", "1.00", None) for i, t in enumerate(ids)]
        folder = f"{scratch_dir}/{f}"
        frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in purchases.RAW_COLUMNS)).coalesce(1)
        frame.write.parquet(folder)
        files.append(spark.read.parquet(folder).select("_metadata.file_path").first()[0])
    found = purchases._first_arrivals(spark, files, frame.schema) \
                     .withColumn("place", F.spark_partition_id()).collect()
    got = {row.transaction_id: (row.customer_id, row.product_id) for row in found}
    assert len(found) == 101
    assert got == {"T0": ("c0", "p50")} | {f"F{f}-{i}": (f"c{f}", f"p{i}") for f in range(2) for i in range(50)}
    if most:
        for f in range(2):
            assert len({row.place for row in found if row.transaction_id.startswith(f"F{f}")}) == 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_stage_metrics_match_batch(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    got = streams.stream_stage_metrics(spark, data)
    stages = runlog.stage_metrics(runlog.task_events(inputs.listener_events(spark, data)))
    _same(got.drop("alert"), stages)
    alerts = runlog.shuffle_ratio(stages).where("alert").count()
    assert got.where("alert").count() == alerts


def _plain_sessions(purchases, gap):
    found = []
    for customer, at, amount in sorted(purchases):
        if found and found[-1][0] == customer and at - found[-1][2] <= gap:
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] + amount]
        else:
            found.append([customer, at, at, 1, amount])
    return [tuple(row) for row in found]


def test_late_purchases_extend_and_merge_sessions(spark, scratch_dir):
    """Purchases made up for the test, in five deliveries with a restart after each; most
    are of one customer, and many lie exactly one gap apart."""
    rng, gap = random.Random(2), dt.timedelta(minutes=30)
    start = dt.datetime(2026, 5, 1)
    rows = [(rng.choice(["A", "A", "A", "B", "C"]), start + gap * rng.randint(0, 900) / 3, i)
            for i in range(500)]
    source, result = f"{scratch_dir}/clean", f"{scratch_dir}/sessions"
    schema = "customer_id string, transaction_date timestamp, amount double"
    odd = [(None, start, 1.0), ("A", None, 1.0)]
    for i in range(5):
        delivery = [(c, t, float(a)) for c, t, a in rows[i::5]] + odd
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(source)
        purchases.sessions_stream(spark, source, result, f"{scratch_dir}/progress").awaitTermination()
    found = sorted(map(tuple, purchases.sessions_table(spark, result).collect()))
    assert found == _plain_sessions(rows, gap)


def test_sessions_equal_session_windows(spark, sf01):
    got = streams.stream_shopping_sessions(spark, sf01)
    bought = streams.stream_clean_transactions(spark, sf01).where(
        "customer_id is not null and transaction_date is not null")
    expected = (bought.groupBy("customer_id", F.session_window("transaction_date", "30 minutes 1 second"))
                .agg(F.min("transaction_date").alias("session_start"),
                     F.max("transaction_date").alias("session_end"), F.count("*").alias("purchases")))
    _same(got.drop("revenue"), expected.drop("session_window"))


def test_stages_that_never_end_stay_open_after_a_restart(spark, scratch_dir):
    """Log lines made up for the test; some stages complete only in a later delivery."""
    schema = ("log_path string, event string, stage_id int, stage_attempt int, "
              "stage_info struct<submission_time long, completion_time long, failure_reason string>")

    def line(event, stage, submitted=None, completed=None, reason=None):
        return ("spark-events/app-1", f"SparkListenerStage{event}", stage, 0, (submitted, completed, reason))

    deliveries = [
        [line("Submitted", 1, 10), line("Submitted", 2, 11), line("Completed", 3, 12, 20)],
        [line("Completed", 1, 10, 30), line("Submitted", 3, 12), line("Submitted", None, 1)],
        [line("Completed", 4, 1, 2), line("Submitted", 5), line("Completed", 5, 40, 50, "lost")]]
    for lines in deliveries:
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        runlog_stream.stage_outcomes_stream(spark, f"{scratch_dir}/log", f"{scratch_dir}/table",
                                            f"{scratch_dir}/progress").awaitTermination()
    found = runlog_stream.current_stage_outcomes(spark, f"{scratch_dir}/table").drop("app_id", "stage_attempt")
    assert sorted(map(tuple, found.collect())) == [
        (1, 10, 30, "completed"), (2, 11, None, "open"), (3, 12, 20, "completed"), (5, None, 50, "failed")]


def test_restart_adds_no_row_twice(spark, data_root, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "purchase_feed.parquet")) \
               .withColumn("_r", F.col("_metadata.row_index"))
    n = raw.count()
    parts = [raw.filter((F.col("_r") >= lo) & (F.col("_r") < hi))
             for lo, hi in ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n))]
    src = os.path.join(scratch_dir, "incoming")
    table, result = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "spend")
    cp = os.path.join(scratch_dir, "cp")

    def land(i):
        # each part lands as its own file, in arrival order
        parts[i].drop("_r").coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)

    land(0)
    land(1)
    purchases.clean_stream(spark, src, table, f"{cp}/clean", max_files_per_trigger=1) \
             .awaitTermination()
    purchases.customer_spend_stream(spark, table, result, f"{cp}/spend").awaitTermination()
    land(2)
    purchases.clean_stream(spark, src, table, f"{cp}/clean", max_files_per_trigger=1) \
             .awaitTermination()
    purchases.customer_spend_stream(spark, table, result, f"{cp}/spend").awaitTermination()

    ordered = raw.withColumn("_f", F.when(F.col("_r") < n // 3, 0)
                                    .when(F.col("_r") < 2 * n // 3, 1).otherwise(2))
    clean = purchases.cleaned_table(spark, table)
    _same(clean, _first_arrivals(ordered))
    spend = purchases.customer_spend_table(spark, result)
    expected = (clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                     .agg(F.count(F.lit(1)).alias("transactions"),
                          money(F.sum("amount")).alias("total_amount"),
                          F.max("transaction_date").alias("last_purchase")))
    _same(spend, expected)


def test_late_copies_are_dropped_without_a_state_for_each_purchase(spark, scratch_dir):
    """Purchases made up for the test, in three deliveries with a restart after each."""
    schema = ("transaction_id string, customer_id string, product_id string, category string, "
              "amount string, timestamp string")
    source, table, progress = (f"{scratch_dir}/{name}" for name in ("in", "clean", "progress"))
    deliveries = [[("T1", "first"), ("T2", "first"), ("T1", "copy"), (None, "no id")],
                  [("T2", "late"), ("T3", "first"), ("T3", "copy")],
                  [("T1", "late"), ("T3", "late"), ("T4", "first")]]
    for delivery in deliveries:
        rows = [(i, c, "P", "Books", "5", "2026-01-02") for i, c in delivery]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        purchases.clean_stream(spark, source, table, progress).awaitTermination()
    found = purchases.cleaned_table(spark, table).select("transaction_id", "customer_id").collect()
    assert sorted(map(tuple, found)) == [(f"T{i}", "first") for i in range(1, 5)]
    assert not os.path.exists(f"{progress}/state")


def test_spend_table_at_a_uri_grows_with_arriving_files(spark, scratch_dir):
    """Purchases made up for the test, in two deliveries around a restart."""
    root = f"file:{scratch_dir}"
    schema = ("transaction_id string, customer_id string, product_id string, category string, "
              "amount string, timestamp string")
    for delivery, customer in enumerate(["C1", "C2"]):
        rows = [(f"T{delivery}{i}", customer, "P", "Books", "5", "2026-01-02") for i in range(3)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/purchase_feed.parquet")
        found = {r.customer_id: r.transactions for r in streams.stream_customer_spend(spark, root).collect()}
    assert found == {"C1": 3, "C2": 3}


def test_totals_grow_in_their_table_without_a_state_store(spark, scratch_dir):
    """Purchases made up for the test, in three deliveries with a restart after each.  The
    first brings no customer and no time; later ones come back to earlier days."""
    first, second = dt.datetime(2026, 5, 1, 9), dt.datetime(2026, 5, 2, 9)
    deliveries = [[(None, None, 1.0)],
                  [("A", first, 1.25), ("A", second, 2.0), ("B", None, None)],
                  [("A", first, 3.0), ("B", first, 4.0), (None, second, 0.5)]]
    source = f"{scratch_dir}/clean"
    jobs = [(purchases.customer_spend_stream, purchases.customer_spend_table, "spend"),
            (purchases.daily_revenue_stream, purchases.daily_revenue_table, "days")]
    found = {}
    for delivery in deliveries:
        spark.createDataFrame(delivery, "customer_id string, transaction_date timestamp, amount double") \
             .coalesce(1).write.mode("append").parquet(source)
        for stream, table, name in jobs:
            progress = f"{scratch_dir}/progress-{name}"
            stream(spark, source, f"{scratch_dir}/{name}", progress).awaitTermination()
            assert not os.path.exists(f"{progress}/state")
            found.setdefault(name, []).append(sorted(map(tuple, table(spark, f"{scratch_dir}/{name}").collect())))
    assert found["spend"] == [[], [("A", 2, 3.25, second), ("B", 1, None, None)],
                              [("A", 3, 6.25, second), ("B", 2, 4.0, first)]]
    assert found["days"] == [[], [(first.date(), 1, 1.25), (second.date(), 1, 2.0)],
                             [(first.date(), 3, 8.25), (second.date(), 2, 2.5)]]
