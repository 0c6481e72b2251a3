"""Run analytics over Spark event logs.

Input is one row per event-log line (``sources.eventlog`` reads real logs
into this layout).  ``task_events`` flattens finished task attempts; the
other operators aggregate them per stage attempt, per run or per executor.
Runs, stages and executors are grouped by key with partial aggregation;
the only windows run over per-stage or per-run rows, never over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salescope.functions import ratio

TASK_END = "SparkListenerTaskEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"

STAGE_KEYS = ("app_id", "stage_id", "stage_attempt")


def app_id_from_path(path: Column | str) -> Column:
    """Run id from a log path: its last segment without a leading
    'events_<n>_' and a trailing '.inprogress'.  Covers both layouts:
    one file per run, and eventlog_v2_<app>/events_<n>_<app>."""
    path = F.col(path) if isinstance(path, str) else path
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(F.regexp_replace(last, r"^events_[0-9]+_", ""), r"\.inprogress$", "")


def _app_names(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("event") == APP_START)
                 .groupBy("log_path").agg(F.min("app_name").alias("app_name")))


def task_events(lines: DataFrame) -> DataFrame:
    """One row per 'SparkListenerTaskEnd' line with run id, job name, stage,
    task and metrics; metric columns are NULL when the line has none."""
    tasks = lines.filter(F.col("event") == TASK_END).drop("app_name")
    tasks = tasks.join(_app_names(lines), "log_path", "left")
    ti, tm = F.col("task_info"), F.col("task_metrics")
    sr, sw = tm["shuffle_read_metrics"], tm["shuffle_write_metrics"]
    return tasks.select(
        app_id_from_path("log_path").alias("app_id"), "app_name",
        F.col("stage_id").cast("int").alias("stage_id"),
        F.col("stage_attempt").cast("int").alias("stage_attempt"),
        ti["task_id"].cast("bigint").alias("task_id"),
        ti["attempt"].cast("int").alias("task_attempt"),
        ti["launch_time"].cast("bigint").alias("launch_ms"),
        ti["finish_time"].cast("bigint").alias("finish_ms"),
        ti["failed"].alias("failed"), ti["executor_id"].alias("executor_id"),
        ti["host"].alias("host"), F.col("task_end_reason").alias("end_reason"),
        tm["executor_run_time"].alias("run_ms"), tm["executor_cpu_time"].alias("cpu_ns"),
        tm["peak_execution_memory"].alias("peak_memory_bytes"),
        tm["memory_bytes_spilled"].alias("memory_spilled_bytes"),
        tm["disk_bytes_spilled"].alias("disk_spilled_bytes"),
        tm["input_metrics"]["records_read"].alias("input_records"),
        tm["input_metrics"]["bytes_read"].alias("input_bytes"),
        tm["output_metrics"]["records_written"].alias("output_records"),
        tm["output_metrics"]["bytes_written"].alias("output_bytes"),
        sr["total_records_read"].alias("shuffle_read_records"),
        (sr["local_bytes_read"] + sr["remote_bytes_read"]).alias("shuffle_read_bytes"),
        sw["shuffle_bytes_written"].alias("shuffle_write_bytes"))


def _sum_both(a: str, b: str) -> Column:
    sa, sb = F.sum(a), F.sum(b)
    return F.when(sa.isNull() & sb.isNull(), F.lit(None).cast("bigint")) \
            .otherwise(F.coalesce(sa, F.lit(0)) + F.coalesce(sb, F.lit(0)))


def stage_metrics(tasks: DataFrame) -> DataFrame:
    """Per stage attempt: tasks, failures, time span, records and bytes read
    (file plus shuffle), shuffle and output written, run and CPU time, peak
    memory."""
    out = tasks.groupBy(*STAGE_KEYS).agg(
        F.min("app_name").alias("app_name"),
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.min("launch_ms").alias("start_ms"), F.max("finish_ms").alias("end_ms"),
        _sum_both("input_records", "shuffle_read_records").alias("input_records"),
        _sum_both("input_bytes", "shuffle_read_bytes").alias("input_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.sum("output_records").alias("output_records"),
        F.sum("run_ms").alias("run_ms"), F.sum("cpu_ns").alias("cpu_ns"),
        F.max("peak_memory_bytes").alias("peak_memory_bytes"))
    return out.select("app_id", "app_name", "stage_id", "stage_attempt", "tasks", "failed_tasks",
                      "start_ms", "end_ms",
                      (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
                      "input_records", "input_bytes", "shuffle_write_bytes", "output_records",
                      "run_ms", "cpu_ns", "peak_memory_bytes")


def run_summary(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run: job name, start, end, duration, completion, stages, tasks,
    failures, shuffle written, peak memory and task success rate."""
    runs = (lines.withColumn("app_id", app_id_from_path("log_path"))
                 .groupBy("app_id")
                 .agg(F.min(F.when(F.col("event") == APP_START, F.col("app_name"))).alias("app_name"),
                      F.min(F.when(F.col("event") == APP_START, F.col("event_time_ms")))
                       .alias("start_ms"),
                      F.max(F.when(F.col("event") == APP_END, F.col("event_time_ms")))
                       .alias("end_ms"),
                      F.count_if(F.col("event") == APP_END).alias("_ends")))
    per_task = tasks.groupBy("app_id").agg(
        F.count_distinct(F.struct("stage_id", "stage_attempt")).alias("stages"),
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.max("peak_memory_bytes").alias("peak_memory_bytes"))
    out = runs.join(per_task, "app_id", "left")
    return out.select(
        "app_id", "app_name", "start_ms", "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        (F.col("_ends") > 0).alias("completed"),
        F.coalesce("stages", F.lit(0)).cast("bigint").alias("stages"),
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("failed_tasks", F.lit(0)).cast("bigint").alias("failed_tasks"),
        "shuffle_write_bytes", "peak_memory_bytes",
        (ratio(F.col("tasks") - F.col("failed_tasks"), "tasks") * 100).alias("success_rate"))


def throughput(stages: DataFrame, high: float = 1000, low: float = 100) -> DataFrame:
    """Records per second of each stage attempt, banded High above ``high``,
    Medium from ``low`` to ``high`` inclusive, Low below ``low``."""
    tput = ratio("input_records", F.col("duration_ms") / 1000)
    out = stages.select(*STAGE_KEYS, F.col("input_records").alias("records"), "duration_ms",
                        tput.alias("throughput"))
    band = (F.when(F.col("throughput").isNull(), F.lit(None).cast("string"))
             .when(F.col("throughput") > high, "High")
             .when(F.col("throughput") >= low, "Medium").otherwise("Low"))
    return out.withColumn("band", band)


def shuffle_alert(bad: float = 2) -> Column:
    """Whether a stage attempt wrote more than ``bad`` times the bytes it read."""
    return F.coalesce(ratio("shuffle_write_bytes", "input_bytes") > bad, F.lit(False))


def shuffle_ratio(stages: DataFrame, good: float = 1, bad: float = 2) -> DataFrame:
    """Shuffle written over bytes read per stage attempt: Good below
    ``good``, Warning from ``good`` to ``bad`` inclusive, Bad above; Bad
    raises the shuffle alert."""
    out = stages.select(*STAGE_KEYS, "input_bytes", "shuffle_write_bytes",
                        ratio("shuffle_write_bytes", "input_bytes").alias("ratio"))
    band = (F.when(F.col("ratio").isNull(), F.lit(None).cast("string"))
             .when(F.col("ratio") < good, "Good")
             .when(F.col("ratio") <= bad, "Warning").otherwise("Bad"))
    return out.withColumn("band", band).withColumn("alert", shuffle_alert(bad))


def bottlenecks(stages: DataFrame, n: int = 3) -> DataFrame:
    """Per run, the ``n`` slowest and the ``n`` most shuffle-heavy stage
    attempts; ties go to the smaller stage id, then attempt."""
    parts = []
    for kind, measure in (("slowest", "duration_ms"), ("shuffle_heaviest", "shuffle_write_bytes")):
        w = Window.partitionBy("app_id").orderBy(F.col(measure).desc_nulls_last(),
                                                 "stage_id", "stage_attempt")
        parts.append(stages.withColumn("rank", F.row_number().over(w))
                           .filter(F.col("rank") <= n)
                           .select("app_id", F.lit(kind).alias("kind"), "rank", "stage_id",
                                   "stage_attempt", F.col(measure).alias("value")))
    return parts[0].unionByName(parts[1])


def timeline(stages: DataFrame) -> DataFrame:
    """Per run, stages in start order with start offset, duration and the
    gap (negative: overlap) after the latest end among earlier stages."""
    order = Window.partitionBy("app_id").orderBy("start_ms", "stage_id", "stage_attempt")
    run = Window.partitionBy("app_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return stages.select(
        "app_id", F.row_number().over(order).alias("seq"), "stage_id", "stage_attempt",
        (F.col("start_ms") - F.min("start_ms").over(run)).alias("start_offset_ms"),
        "duration_ms", (F.col("start_ms") - F.max("end_ms").over(earlier)).alias("gap_ms"))


def _history(partition: list[str], order: list[str], history: int) -> Window:
    """The up to ``history`` rows before this one; unknown times sort last."""
    return Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_last() for c in order]) \
                 .rowsBetween(-history, -1)


def stage_regressions(stages: DataFrame, runs: DataFrame, factor: float = 2.0,
                      history: int = 10) -> DataFrame:
    """Per stage of a run: duration across its attempts, and the mean of the
    same job's stage over up to ``history`` earlier runs that have it; a
    regression is more than ``factor`` times that mean."""
    per = stages.groupBy("app_id", "stage_id").agg(
        F.min("app_name").alias("app_name"),
        (F.max("end_ms") - F.min("start_ms")).alias("duration_ms"))
    per = per.join(runs.select("app_id", F.col("start_ms").alias("run_start_ms")), "app_id", "left")
    w = _history(["app_name", "stage_id"], ["run_start_ms", "app_id"], history)
    base = F.when(F.col("app_name").isNotNull(), F.avg("duration_ms").over(w))
    out = per.withColumn("baseline_ms", base)
    return out.select("app_id", "app_name", "stage_id", "run_start_ms", "duration_ms",
                      "baseline_ms", ratio("duration_ms", "baseline_ms").alias("ratio"),
                      F.when(F.col("baseline_ms") != 0,
                             F.col("duration_ms") > factor * F.col("baseline_ms"))
                       .alias("regression"))


def run_regressions(runs: DataFrame, factor: float = 2.0, history: int = 10) -> DataFrame:
    """Completed runs of named jobs against the mean duration of up to
    ``history`` earlier runs of the same job."""
    done = runs.filter(F.col("completed") & F.col("app_name").isNotNull())
    w = _history(["app_name"], ["start_ms", "app_id"], history)
    out = done.withColumn("baseline_ms", F.avg("duration_ms").over(w))
    return out.select("app_id", "app_name", "start_ms", "duration_ms", "baseline_ms",
                      ratio("duration_ms", "baseline_ms").alias("ratio"),
                      (F.col("duration_ms") > factor * F.col("baseline_ms")).alias("regression"))


def incomplete_runs(lines: DataFrame) -> DataFrame:
    """Runs whose log has no application end, with how far they got."""
    per = (lines.withColumn("app_id", app_id_from_path("log_path"))
                .groupBy("app_id")
                .agg(F.count_if(F.col("event") == APP_END).alias("_ends"),
                     F.min("log_path").alias("log_path"),
                     F.min(F.when(F.col("event") == APP_START, F.col("app_name"))).alias("app_name"),
                     F.count_distinct(F.when(F.col("event") == STAGE_COMPLETED, F.col("stage_id")))
                      .alias("stages_completed"),
                     F.count_if(F.col("event") == TASK_END).alias("tasks_ended"),
                     F.max("line_no").alias("last_line")))
    return per.filter(F.col("_ends") == 0).select("app_id", "app_name", "log_path",
                                                  "stages_completed", "tasks_ended", "last_line")


def task_failures(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stage attempts with failed or retried tasks, or that are reruns, with
    the stage's failure reason."""
    per = (tasks.groupBy(*STAGE_KEYS)
                .agg(F.count_if(F.col("failed")).alias("failed_tasks"),
                     F.count_if(F.col("task_attempt") > 0).alias("retried_tasks"),
                     F.count_if(F.col("end_reason") == "FetchFailed").alias("fetch_failures"))
                .filter((F.col("failed_tasks") > 0) | (F.col("retried_tasks") > 0)
                        | (F.col("stage_attempt") > 0)))
    reasons = (lines.filter(F.col("event") == STAGE_COMPLETED)
                    .groupBy(app_id_from_path("log_path").alias("app_id"),
                             F.col("stage_id").cast("int").alias("stage_id"),
                             F.col("stage_attempt").cast("int").alias("stage_attempt"))
                    .agg(F.min(F.col("stage_info")["failure_reason"]).alias("failure_reason")))
    return per.join(reasons, list(STAGE_KEYS), "left")


def executor_load(tasks: DataFrame) -> DataFrame:
    """Per run and executor: tasks, failures, busy time and its share of the
    run's busy time."""
    per = tasks.groupBy("app_id", "executor_id").agg(
        F.min("host").alias("host"), F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).alias("busy_ms"))
    run = Window.partitionBy("app_id")
    return per.withColumn("busy_share", ratio("busy_ms", F.sum("busy_ms").over(run)))


def cpu_efficiency(stages: DataFrame) -> DataFrame:
    """CPU time over task run time per stage attempt."""
    cpu_ms = (F.col("cpu_ns") / 1e6).alias("cpu_ms")
    return stages.select(*STAGE_KEYS, cpu_ms, "run_ms") \
                 .withColumn("efficiency", ratio("cpu_ms", "run_ms"))


def task_skew(tasks: DataFrame, straggler_factor: float = 3.0) -> DataFrame:
    """Per stage attempt: tasks with a run time, their median (the
    ceil(n/2)-th smallest), maximum, max/median and stragglers (above
    ``straggler_factor`` times the median)."""
    timed = tasks.filter(F.col("run_ms").isNotNull())
    med = timed.groupBy(*STAGE_KEYS).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run_ms)").cast("bigint")
         .alias("median_run_ms"),
        F.max("run_ms").alias("max_run_ms"))
    medians = med.select(*[F.col(k).alias(f"_m_{k}") for k in STAGE_KEYS], "median_run_ms")
    same = [timed[k].eqNullSafe(medians[f"_m_{k}"]) for k in STAGE_KEYS]
    strag = (timed.join(medians, same)
                  .groupBy(*[F.col(f"_m_{k}").alias(k) for k in STAGE_KEYS])
                  .agg(F.count_if(F.col("run_ms") > straggler_factor * F.col("median_run_ms"))
                        .alias("stragglers")))
    same = [med[k].eqNullSafe(strag[k]) for k in STAGE_KEYS]
    return med.join(strag, same).select(
        *[med[k] for k in STAGE_KEYS], "tasks", "median_run_ms", "max_run_ms",
        ratio("max_run_ms", "median_run_ms").alias("skew_ratio"), "stragglers")


def memory_pressure(tasks: DataFrame) -> DataFrame:
    """Stage attempts that spilled, with peak memory and spilled volume."""
    spilled = (F.col("memory_spilled_bytes") > 0) | (F.col("disk_spilled_bytes") > 0)
    per = tasks.groupBy(*STAGE_KEYS).agg(
        F.max("peak_memory_bytes").alias("peak_memory_bytes"),
        F.sum("memory_spilled_bytes").alias("memory_spilled_bytes"),
        F.sum("disk_spilled_bytes").alias("disk_spilled_bytes"),
        F.count_if(F.coalesce(spilled, F.lit(False))).alias("spilling_tasks"))
    total = F.coalesce("memory_spilled_bytes", F.lit(0)) + F.coalesce("disk_spilled_bytes", F.lit(0))
    return per.filter(total > 0)


def task_duration_quantiles(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of task run time per
    stage attempt (rank error at most n / ``accuracy``), with the exact
    task count."""
    q = F.percentile_approx("run_ms", [0.5, 0.9, 0.99], accuracy)
    per = (tasks.filter(F.col("run_ms").isNotNull()).groupBy(*STAGE_KEYS)
                .agg(F.count(F.lit(1)).alias("tasks"), q.alias("_q")))
    return per.select(*STAGE_KEYS, "tasks", F.col("_q")[0].alias("p50_ms"),
                      F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"))


def performance_alerts(tasks: DataFrame, stages: DataFrame, regressions: DataFrame) -> DataFrame:
    """One row per (run, stage, alert) among shuffle_bad, low_throughput,
    task_failures and regression."""
    sr = shuffle_ratio(stages).filter(F.col("band") == "Bad") \
        .select("app_id", "stage_id", F.lit("shuffle_bad").alias("alert"))
    tp = throughput(stages).filter(F.col("band") == "Low") \
        .select("app_id", "stage_id", F.lit("low_throughput").alias("alert"))
    tf = stages.filter(F.col("failed_tasks") > 0) \
        .select("app_id", "stage_id", F.lit("task_failures").alias("alert"))
    rg = regressions.filter(F.col("regression")) \
        .select("app_id", "stage_id", F.lit("regression").alias("alert"))
    alerts = sr.unionByName(tp).unionByName(tf).unionByName(rg).distinct()
    names = tasks.groupBy("app_id").agg(F.min("app_name").alias("app_name"))
    return alerts.join(names, "app_id", "left").select("app_id", "app_name", "stage_id", "alert")
