"""How well runs used their machines: tasks at once, slow hosts, lost executors.

Inputs are the task attempts of ``operators.runlog.task_events`` and, for
executor losses, flat event-log lines of runs whose executors come and go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salescope.functions import ratio
from salescope.operators.intervals import moments_in_spans
from salescope.operators.runlog import APP_START, STAGE_KEYS, TASK_END, app_id_from_path

# The reason Spark logs when dynamic allocation gives an idle executor back.
IDLE_REMOVAL = "Executor killed by driver."


def _usage(timed: DataFrame, keys: list[str], span_ms: int) -> DataFrame:
    """Per ``keys``: the most tasks that ran at one moment, and the time with and without
    a running task between the first launch and the last finish.

    Starts and finishes are added up per millisecond, and the time is cut into spans of
    ``span_ms``, so that a long run is counted by many tasks: within a span the number
    running is known up to the number that ran when the span began, and that is added
    from the few span rows.
    """
    changes = (timed.select(*keys, F.explode(F.array(
                        F.struct(F.col("launch_ms").alias("at"), F.lit(1).alias("by")),
                        F.struct(F.col("finish_ms").alias("at"), F.lit(-1).alias("by")))).alias("c"))
                    .groupBy(*keys, F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
                    .withColumn("span", F.floor(F.col("at") / span_ms)))
    in_span = Window.partitionBy(*keys, "span").orderBy("at")
    # Levels relative to the number running when the span began.
    levels = changes.select(
        *keys, "span", "at", "by", F.sum("by").over(in_span).alias("level"),
        (F.lead("at").over(in_span) - F.col("at")).alias("lasts"))
    spans = (levels.groupBy(*keys, "span", "level")
                   .agg(F.sum("lasts").alias("lasts"), F.sum("by").alias("by"),
                        F.min("at").alias("first"), F.max("at").alias("last"))
                   .groupBy(*keys, "span")
                   .agg(F.max("level").alias("highest"), F.min("level").alias("lowest"),
                        F.coalesce(F.min_by("lasts", "level"), F.lit(0)).alias("at_lowest"),
                        F.sum("by").alias("by"),
                        F.min("first").alias("first"), F.max("last").alias("last")))

    run = Window.partitionBy(*keys).orderBy("span")
    running = F.coalesce(F.sum("by").over(run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = spans.withColumns({"before": running, "next": F.lead("first").over(run)})
    idle = (F.when(F.col("before") + F.col("lowest") == 0, F.col("at_lowest")).otherwise(0)
            + F.when(F.col("before") + F.col("by") == 0,
                     F.coalesce(F.col("next") - F.col("last"), F.lit(0))).otherwise(0))
    whole = F.max("last") - F.min("first")
    return known.groupBy(*keys).agg(
        F.max(F.col("before") + F.col("highest")).alias("peak_tasks"),
        F.sum(idle).alias("idle_ms"),
        (whole - F.sum(idle)).alias("busy_ms"))


def run_parallelism(tasks: DataFrame, span_ms: int = 600_000) -> DataFrame:
    """Per run: tasks, the most that ran at one moment, the time with and
    without a running task, and the mean number running while any did.

    A task runs from its launch up to, but not including, its finish; attempts
    without both times, or that took no time, are left out.
    """
    timed = tasks.where("finish_ms > launch_ms")
    totals = timed.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"), F.count(F.lit(1)).alias("tasks"),
        F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("_task_ms"))
    return totals.join(_usage(timed, ["app_id"], span_ms), "app_id").select(
        "app_id", "app_name", "tasks", "peak_tasks", "busy_ms", "idle_ms",
        ratio("_task_ms", "busy_ms").alias("mean_tasks"))


def slow_hosts(tasks: DataFrame) -> DataFrame:
    """Per host: tasks, failures, and its run time against its peers'.

    A host is compared on successful attempts with a run time, in stage
    attempts that two hosts or more took part in.  ``expected_ms`` is what those
    attempts would have taken at the mean run time of their stage attempt;
    ``slowdown`` above 1 marks a slow host and is NULL where nothing compares.
    """
    compared = ~F.col("failed") & F.col("run_ms").isNotNull()
    # One row per stage attempt and host, so windows never run over tasks.
    parts = tasks.where("host is not null").groupBy(*STAGE_KEYS, "host").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.count_if(compared).alias("_n"), F.sum(F.when(compared, F.col("run_ms"))).alias("_ms"))
    stage = Window.partitionBy(*STAGE_KEYS)
    parts = parts.withColumns({"_hosts": F.count_if(F.col("_n") > 0).over(stage),
                               "_mean": ratio(F.sum("_ms").over(stage), F.sum("_n").over(stage))})
    peers = (F.col("_hosts") >= 2) & (F.col("_n") > 0)
    hosts = parts.groupBy("host").agg(
        F.sum("tasks").alias("tasks"), F.sum("failed_tasks").alias("failed_tasks"),
        F.coalesce(F.sum(F.when(peers, F.col("_ms"))), F.lit(0)).alias("busy_ms"),
        F.coalesce(F.sum(F.when(peers, F.col("_n") * F.col("_mean"))), F.lit(0.0))
         .alias("expected_ms"))
    return hosts.select("host", "tasks", "failed_tasks",
                        ratio("failed_tasks", "tasks").alias("failure_rate"), "busy_ms",
                        "expected_ms", ratio("busy_ms", "expected_ms").alias("slowdown"))


def _is_loss():
    """Whether a line says that an executor was lost, not given back as idle."""
    return ((F.col("event") == "SparkListenerExecutorRemoved")
            & ~F.col("removed_reason").eqNullSafe(IDLE_REMOVAL))


def tasks_at_executor_loss(lines: DataFrame) -> DataFrame:
    """Every task that was running, on any executor of the run, when one was lost: one
    row for each loss and task.

    A task runs from its launch up to, but not including, its finish.  Losses without a
    time and tasks without both times are left out.
    """
    lines = lines.withColumn("app_id", app_id_from_path("log_path"))
    losses = lines.where(_is_loss()).select(
        "app_id", F.col("executor_id").alias("lost_executor_id"), F.col("event_time_ms").alias("lost_ms"))
    tasks = lines.where(F.col("event") == TASK_END).select(
        "app_id", "task_id", "stage_id", "stage_attempt", "task_end_reason", "executor_id",
        "launch_time", "finish_time")
    return moments_in_spans(losses, tasks, "app_id", "lost_ms", "launch_time", "finish_time").select(
        "app_id", "lost_executor_id", "lost_ms", "task_id", "stage_id", "stage_attempt",
        (F.col("lost_ms") - F.col("launch_time")).alias("ran_ms"),
        F.coalesce(F.col("executor_id") == F.col("lost_executor_id"), F.lit(False))
         .alias("on_lost_executor"), "task_end_reason")


def executor_loss_impact(lines: DataFrame) -> DataFrame:
    """Per run: executors lost, tasks that died with them, fetches that failed
    because of them, and the stages and tasks rerun after such a failure.

    Executors given back because they were idle are not lost.  A fetch failure
    counts if the executor it blames was reported lost on an earlier line, and a
    stage rerun if the latest fetch failure before it counts.
    """
    lines = lines.withColumn("app_id", app_id_from_path("log_path"))
    lost = (lines.where(_is_loss() & F.col("executor_id").isNotNull())
                 .groupBy("app_id", F.col("executor_id").alias("blamed_executor_id"))
                 .agg(F.min("line_no").alias("_lost_at")))

    ended, reason = F.col("event") == TASK_END, F.col("task_end_reason")
    died = ended & (reason == "ExecutorLostFailure")
    unfetched = ended & (reason == "FetchFailed")
    rerun = (F.col("event") == "SparkListenerStageSubmitted") & (F.col("stage_attempt") > 0)
    # Only these few lines of a run matter; tasks that went well are never shuffled.
    trouble = (lines.where(died | unfetched | rerun)
                    .select("app_id", "line_no", "num_tasks", "blamed_executor_id",
                            F.coalesce(died, F.lit(False)).alias("died"),
                            F.coalesce(unfetched, F.lit(False)).alias("unfetched"),
                            F.coalesce(rerun, F.lit(False)).alias("rerun"))
                    .join(lost, ["app_id", "blamed_executor_id"], "left")
                    .withColumn("by_loss", F.col("unfetched") & F.coalesce(
                        F.col("_lost_at") < F.col("line_no"), F.lit(False))))
    earlier = Window.partitionBy("app_id").orderBy("line_no") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    cause = F.last(F.when(F.col("unfetched"), F.col("by_loss")), ignorenulls=True).over(earlier)
    counted = trouble.withColumn("caused", F.col("rerun") & F.coalesce(cause, F.lit(False)))
    impact = counted.groupBy("app_id").agg(
        F.count_if(F.col("died") & F.col("_lost_at").isNotNull()).alias("lost_tasks"),
        F.count_if("by_loss").alias("fetch_failures"),
        F.count_if("caused").alias("stage_reruns"),
        F.sum(F.when(F.col("caused"), F.col("num_tasks"))).alias("rerun_tasks"))

    runs = lines.groupBy("app_id").agg(
        F.min(F.when(F.col("event") == APP_START, F.col("app_name"))).alias("app_name"))
    executors = lost.groupBy("app_id").agg(F.count(F.lit(1)).alias("lost_executors"))
    counts = ("lost_executors", "lost_tasks", "fetch_failures", "stage_reruns", "rerun_tasks")
    return (runs.join(executors, "app_id", "left").join(impact, "app_id", "left")
                .select("app_id", "app_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                for c in counts]))


def executor_idle_cost(lines: DataFrame, span_ms: int = 600_000) -> DataFrame:
    """Per job name: runs, executors, the time they were held and the time they were busy.

    An executor is held from when it was added until it was removed, or to the last
    moment its run's log knows of.  It is busy while at least one of its tasks runs in
    that time.  Executors without a time of being added are left out, and so are tasks
    without both times.
    """
    lines = lines.withColumn("app_id", app_id_from_path("log_path"))
    runs = lines.groupBy("app_id").agg(
        F.min(F.when(F.col("event") == APP_START, F.col("app_name"))).alias("app_name"),
        F.greatest(F.max("event_time_ms"), F.max("finish_time")).alias("_last"))
    added, removed = (F.when(F.col("event") == f"SparkListenerExecutor{what}", F.col("event_time_ms"))
                      for what in ("Added", "Removed"))
    keys = ["app_id", "executor_id"]
    held = (lines.where("executor_id is not null").groupBy(*keys)
                 .agg(F.min(added).alias("_from"), F.max(removed).alias("_to"))
                 .where("_from is not null").join(runs, "app_id")
                 .withColumn("_to", F.greatest("_from", F.coalesce("_to", "_last"))))
    worked = (lines.where((F.col("event") == TASK_END) & (F.col("finish_time") > F.col("launch_time")))
                   .select(*keys, "launch_time", "finish_time").join(held, keys)
                   .select(*keys, F.greatest("launch_time", "_from").alias("launch_ms"),
                           F.least("finish_time", "_to").alias("finish_ms"))
                   .where("finish_ms > launch_ms"))
    busy = _usage(worked, keys, span_ms).select(*keys, "busy_ms")
    return (held.join(busy, keys, "left").groupBy("app_name").agg(
                F.count_distinct("app_id").alias("runs"), F.count(F.lit(1)).alias("executors"),
                F.sum(F.col("_to") - F.col("_from")).alias("held_ms"),
                F.coalesce(F.sum("busy_ms"), F.lit(0)).alias("busy_ms"))
                .withColumn("idle_share", 1 - ratio("busy_ms", "held_ms")))
