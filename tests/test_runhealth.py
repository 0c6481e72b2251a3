"""Tasks at once, counted over few or many spans of a run."""

from __future__ import annotations

import pytest

from salescope.operators.runhealth import executor_idle_cost, run_parallelism


@pytest.mark.parametrize("span_ms", [1, 7, 600_000])
def test_parallelism_does_not_depend_on_the_span(spark, span_ms):
    # made-up tasks: two overlap, one starts as another ends, then a gap, then one
    # more; the last two took no time or never finished
    times = [(0, 10), (5, 20), (20, 30), (50, 60), (55, 55), (58, None)]
    tasks = spark.createDataFrame([("r", "job", a, b) for a, b in times],
                                  "app_id string, app_name string, launch_ms long, finish_ms long")
    got = [tuple(r) for r in run_parallelism(tasks, span_ms).collect()]
    assert got == [("r", "job", 4, 2, 40, 20, 45 / 40)]


@pytest.mark.parametrize("span_ms", [3, 600_000])
def test_idle_time_of_executors(spark, span_ms):
    # made-up log: executor 1 is removed at 100 while a task runs, 2 stays to the end,
    # 3 was never added, 4 was removed before it was added
    lines = [("SparkListenerApplicationStart", "job", None, 0, None, None),
             ("SparkListenerExecutorAdded", None, "1", 10, None, None),
             ("SparkListenerExecutorAdded", None, "2", 20, None, None),
             ("SparkListenerExecutorAdded", None, "4", 50, None, None),
             ("SparkListenerExecutorRemoved", None, "4", 40, None, None),
             ("SparkListenerExecutorRemoved", None, "1", 100, None, None)]
    lines += [("SparkListenerTaskEnd", None, executor, None, begin, end) for executor, begin, end in [
        ("1", 5, 30), ("1", 20, 40), ("1", 90, 120), ("2", 150, 220), ("2", 160, None), ("3", 0, 50)]]
    log = spark.createDataFrame([("logs/app-1", *line) for line in lines],
                                "log_path string, event string, app_name string, executor_id string, "
                                "event_time_ms long, launch_time long, finish_time long")
    found = [tuple(row) for row in executor_idle_cost(log, span_ms).collect()]
    assert found == [("job", 1, 3, 90 + 200, 40 + 70, 1 - 110 / 290)]
