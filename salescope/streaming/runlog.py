"""Per-stage metrics kept current while event logs are written.

Two stateful aggregations run over the stream of log lines: task ends per
stage attempt, and job names per run.  Both emit only the keys a batch
touched and upsert them into versioned tables; the result joins the two and
adds the shuffle alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.operators.runlog import (APP_START, STAGE_KEYS, TASK_END, app_id_from_path,
                                        shuffle_alert)
from salescope.streaming.tables import latest_version, read_stream, upsert


def _task_rows(lines: DataFrame) -> DataFrame:
    ti, tm = F.col("task_info"), F.col("task_metrics")
    sr = tm["shuffle_read_metrics"]
    return lines.filter(F.col("event") == TASK_END).select(
        app_id_from_path("log_path").alias("app_id"),
        F.col("stage_id").cast("int").alias("stage_id"),
        F.col("stage_attempt").cast("int").alias("stage_attempt"),
        ti["launch_time"].alias("launch_ms"), ti["finish_time"].alias("finish_ms"),
        ti["failed"].alias("failed"),
        tm["input_metrics"]["records_read"].alias("input_records"),
        sr["total_records_read"].alias("shuffle_read_records"),
        tm["input_metrics"]["bytes_read"].alias("input_bytes"),
        (sr["local_bytes_read"] + sr["remote_bytes_read"]).alias("shuffle_read_bytes"),
        tm["shuffle_write_metrics"]["shuffle_bytes_written"].alias("shuffle_write_bytes"),
        tm["output_metrics"]["records_written"].alias("output_records"),
        tm["executor_run_time"].alias("run_ms"), tm["executor_cpu_time"].alias("cpu_ns"),
        tm["peak_execution_memory"].alias("peak_memory_bytes"))


def _stage_aggregates(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy(*STAGE_KEYS).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("failed")).alias("failed_tasks"),
        F.min("launch_ms").alias("start_ms"), F.max("finish_ms").alias("end_ms"),
        F.sum("input_records").alias("_in_rec"), F.sum("shuffle_read_records").alias("_sh_rec"),
        F.sum("input_bytes").alias("_in_b"), F.sum("shuffle_read_bytes").alias("_sh_b"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.sum("output_records").alias("output_records"), F.sum("run_ms").alias("run_ms"),
        F.sum("cpu_ns").alias("cpu_ns"), F.max("peak_memory_bytes").alias("peak_memory_bytes"))


def stage_metrics_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streams that keep ``root/stages`` and ``root/runs``
    current from the event-log lines under ``source``."""
    lines = read_stream(spark, source, max_files_per_trigger)
    stages = _stage_aggregates(_task_rows(lines))
    names = (lines.filter(F.col("event") == APP_START)
                  .groupBy(app_id_from_path("log_path").alias("app_id"))
                  .agg(F.min("app_name").alias("app_name")))

    def start(df: DataFrame, name: str, keys: list[str]) -> StreamingQuery:
        def merge(batch: DataFrame, batch_id: int) -> None:
            upsert(spark, f"{root}/{name}", batch_id, batch, keys)
        w = (df.writeStream.outputMode("update").foreachBatch(merge)
               .option("checkpointLocation", f"{checkpoint}/{name}"))
        return (w.trigger(availableNow=True) if available_now else w).start()

    return [start(stages, "stages", list(STAGE_KEYS)), start(names, "runs", ["app_id"])]


def _both(a: str, b: str):
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None).cast("bigint")) \
            .otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def current_stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stage metrics as of the latest versions, with the shuffle alert."""
    stages = latest_version(spark, f"{root}/stages")
    runs = latest_version(spark, f"{root}/runs")
    return stages.join(runs, "app_id", "left").select(
        "app_id", "app_name", "stage_id", "stage_attempt", "tasks", "failed_tasks",
        "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        _both("_in_rec", "_sh_rec").alias("input_records"),
        _both("_in_b", "_sh_b").alias("input_bytes"), "shuffle_write_bytes",
        "output_records", "run_ms", "cpu_ns", "peak_memory_bytes").withColumn("alert", shuffle_alert())


def stage_outcomes_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the table ``root`` of stage attempts and how they ended current from the
    event-log lines under ``source``.

    Submissions and completions meet in Spark's state store, one small row for each stage
    attempt, whichever comes first and however far apart they are: an inner or outer join
    of two streams would have to give up on a stage after some time.
    """
    info, event = F.col("stage_info"), F.col("event")
    submitted, completed = (event == f"SparkListenerStage{end}" for end in ("Submitted", "Completed"))
    outcomes = (read_stream(spark, source, max_files_per_trigger)
                .where((submitted | completed) & F.col("stage_id").isNotNull()
                       & F.col("stage_attempt").isNotNull())
                .groupBy(app_id_from_path("log_path").alias("app_id"),
                         F.col("stage_id").cast("int").alias("stage_id"),
                         F.col("stage_attempt").cast("int").alias("stage_attempt"))
                .agg(F.bool_or(submitted).alias("_submitted"), F.bool_or(completed).alias("_completed"),
                     F.bool_or(completed & info["failure_reason"].isNotNull()).alias("_failed"),
                     F.min(F.when(submitted, info["submission_time"])).alias("submitted_ms"),
                     F.max(F.when(completed, info["completion_time"])).alias("completed_ms")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, root, batch_id, batch, list(STAGE_KEYS))

    writer = (outcomes.writeStream.outputMode("update").foreachBatch(merge)
                      .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_stage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every stage attempt submitted so far: completed, failed or still open."""
    outcome = F.when(F.col("_failed"), "failed").when(F.col("_completed"), "completed").otherwise("open")
    return latest_version(spark, root).where("_submitted").select(
        *STAGE_KEYS, "submitted_ms", "completed_ms", outcome.alias("outcome"))
