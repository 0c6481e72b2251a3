"""Reader for Spark event logs.

Spark writes one JSON object per line, either one file per run
(``<dir>/<app_id>[.inprogress]``) or, with rolling logs, a folder per run
(``<dir>/eventlog_v2_<app_id>/events_<n>_<app_id>``).  The reader turns a
folder of such logs, uncompressed, into one row per line in the layout the
run-analytics operators take: log_path, line_no, event, event_time_ms,
app_name, app_id, stage_id, stage_attempt, stage_info, task_info,
task_end_reason and task_metrics.  ``read_executor_events`` gives the same lines in a flat
layout for the reports on lost and idle executors.

Lines are read in parallel as text and parsed with ``from_json``; a large log
is read in several splits, and its lines are numbered without bringing them
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _s(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_LONG, _INT, _STR, _BOOL = LongType(), IntegerType(), StringType(), BooleanType()

# The parts of Spark's listener-event JSON that the analytics use.
EVENT_JSON = _s([
    ("Event", _STR), ("Timestamp", _LONG), ("Submission Time", _LONG),
    ("Completion Time", _LONG), ("App Name", _STR), ("App ID", _STR),
    ("Stage ID", _INT), ("Stage Attempt ID", _INT),
    ("Stage Info", _s([("Stage ID", _INT), ("Stage Attempt ID", _INT), ("Stage Name", _STR),
                       ("Number of Tasks", _INT), ("Submission Time", _LONG),
                       ("Completion Time", _LONG), ("Failure Reason", _STR)])),
    ("Executor ID", _STR), ("Executor Info", _s([("Host", _STR)])), ("Removed Reason", _STR),
    ("Task End Reason", _s([("Reason", _STR), ("Executor ID", _STR),
                            ("Block Manager Address", _s([("Executor ID", _STR)]))])),
    ("Task Info", _s([("Task ID", _LONG), ("Attempt", _INT), ("Launch Time", _LONG),
                      ("Finish Time", _LONG), ("Executor ID", _STR), ("Host", _STR),
                      ("Failed", _BOOL), ("Killed", _BOOL)])),
    ("Task Metrics", _s([
        ("Executor Run Time", _LONG), ("Executor CPU Time", _LONG),
        ("Peak Execution Memory", _LONG), ("Memory Bytes Spilled", _LONG),
        ("Disk Bytes Spilled", _LONG),
        ("Input Metrics", _s([("Bytes Read", _LONG), ("Records Read", _LONG)])),
        ("Output Metrics", _s([("Bytes Written", _LONG), ("Records Written", _LONG)])),
        ("Shuffle Read Metrics", _s([("Remote Bytes Read", _LONG), ("Local Bytes Read", _LONG),
                                     ("Total Records Read", _LONG)])),
        ("Shuffle Write Metrics", _s([("Shuffle Bytes Written", _LONG),
                                      ("Shuffle Records Written", _LONG)])),
    ])),
    # Holds the text of a line that isn't a whole JSON object.
    ("_cut_off", _STR),
])

_TIMED_EVENTS = {
    "SparkListenerApplicationStart": "Timestamp", "SparkListenerApplicationEnd": "Timestamp",
    "SparkListenerExecutorAdded": "Timestamp", "SparkListenerExecutorRemoved": "Timestamp",
    "SparkListenerJobStart": "Submission Time", "SparkListenerJobEnd": "Completion Time",
}


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` with its file, its number there, and its JSON as ``e``."""
    text = (spark.read.option("recursiveFileLookup", "true").text(path)
                 .select("value", F.col("_metadata.file_path").alias("log_path"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_pos")))
    # A split's lines have consecutive positions, so a line's number is its place in
    # the split plus the lines of the splits before: only one row a split is windowed.
    before = Window.partitionBy("log_path").orderBy("_block") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    splits = (text.groupBy("log_path", "_block")
                  .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
                  .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))))
    lines = text.join(splits, ["log_path", "_block"]).withColumn(
        "line_no", F.col("_pos") - F.col("_first") + F.col("_before") + 1)
    json = F.from_json("value", EVENT_JSON, {"columnNameOfCorruptRecord": "_cut_off"})
    return lines.select("log_path", "line_no", "value", json.alias("e"))


def _whole():
    return F.col("e._cut_off").isNull() & F.col("e.Event").isNotNull()


def _event_time():
    time = F.lit(None).cast("long")
    for name, field in _TIMED_EVENTS.items():
        time = F.when(F.col("e.Event") == name, F.col("e")[field]).otherwise(time)
    return time


def cut_off_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines under ``path`` that aren't whole events, such as the last one of a run that
    was stopped: log_path, line_no and the text there is."""
    return _read(spark, path).where(~_whole()).select("log_path", "line_no", F.col("value").alias("text"))


def read_executor_events(spark: SparkSession, path: str) -> DataFrame:
    """Event-log lines under ``path`` in the flat layout of the executor reports, with
    lost executors, the reason of their removal, and the executor that a failed task
    blames.  Cut-off lines are left out; ``cut_off_lines`` has them."""
    e = F.col("e")
    stage, task, end = e["Stage Info"], e["Task Info"], e["Task End Reason"]
    blamed = (F.when(end["Reason"] == "ExecutorLostFailure", end["Executor ID"])
               .when(end["Reason"] == "FetchFailed", end["Block Manager Address"]["Executor ID"]))
    return _read(spark, path).where(_whole()).select(
        "log_path", "line_no", e["Event"].alias("event"), _event_time().alias("event_time_ms"),
        e["App Name"].alias("app_name"),
        F.coalesce(e["Executor ID"], task["Executor ID"]).alias("executor_id"),
        F.coalesce(e["Executor Info"]["Host"], task["Host"]).alias("host"),
        e["Removed Reason"].alias("removed_reason"),
        F.coalesce(stage["Stage ID"], e["Stage ID"]).cast("long").alias("stage_id"),
        F.coalesce(stage["Stage Attempt ID"], e["Stage Attempt ID"]).alias("stage_attempt"),
        stage["Number of Tasks"].alias("num_tasks"), task["Task ID"].alias("task_id"),
        task["Attempt"].alias("task_attempt"), task["Launch Time"].alias("launch_time"),
        task["Finish Time"].alias("finish_time"), end["Reason"].alias("task_end_reason"),
        blamed.alias("blamed_executor_id"))


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Event-log lines under ``path`` (files or per-run folders, finished or
    ``.inprogress``) as one row per whole line."""
    parsed, e = _read(spark, path).where(_whole()), F.col("e")
    si, ti, tm = e["Stage Info"], e["Task Info"], e["Task Metrics"]
    is_stage = e["Event"].isin("SparkListenerStageSubmitted", "SparkListenerStageCompleted")
    is_task = e["Event"] == "SparkListenerTaskEnd"
    return parsed.select(
        "log_path", "line_no", e["Event"].alias("event"), _event_time().alias("event_time_ms"),
        e["App Name"].alias("app_name"), e["App ID"].alias("app_id"),
        F.coalesce(si["Stage ID"], e["Stage ID"]).alias("stage_id"),
        F.coalesce(si["Stage Attempt ID"], e["Stage Attempt ID"]).alias("stage_attempt"),
        F.when(is_stage, F.struct(
            si["Stage Name"].alias("name"), si["Number of Tasks"].alias("num_tasks"),
            si["Submission Time"].alias("submission_time"),
            si["Completion Time"].alias("completion_time"),
            si["Failure Reason"].alias("failure_reason"))).alias("stage_info"),
        F.when(is_task, F.struct(
            ti["Task ID"].alias("task_id"), ti["Attempt"].alias("attempt"),
            ti["Launch Time"].alias("launch_time"), ti["Finish Time"].alias("finish_time"),
            ti["Executor ID"].alias("executor_id"), ti["Host"].alias("host"),
            ti["Failed"].alias("failed"), ti["Killed"].alias("killed"))).alias("task_info"),
        e["Task End Reason"]["Reason"].alias("task_end_reason"),
        F.when(is_task & tm.isNotNull(), F.struct(
            tm["Executor Run Time"].alias("executor_run_time"),
            tm["Executor CPU Time"].alias("executor_cpu_time"),
            tm["Peak Execution Memory"].alias("peak_execution_memory"),
            tm["Memory Bytes Spilled"].alias("memory_bytes_spilled"),
            tm["Disk Bytes Spilled"].alias("disk_bytes_spilled"),
            F.struct(tm["Input Metrics"]["Bytes Read"].alias("bytes_read"),
                     tm["Input Metrics"]["Records Read"].alias("records_read"))
             .alias("input_metrics"),
            F.struct(tm["Output Metrics"]["Bytes Written"].alias("bytes_written"),
                     tm["Output Metrics"]["Records Written"].alias("records_written"))
             .alias("output_metrics"),
            F.struct(tm["Shuffle Read Metrics"]["Remote Bytes Read"].alias("remote_bytes_read"),
                     tm["Shuffle Read Metrics"]["Local Bytes Read"].alias("local_bytes_read"),
                     tm["Shuffle Read Metrics"]["Total Records Read"].alias("total_records_read"))
             .alias("shuffle_read_metrics"),
            F.struct(tm["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                       .alias("shuffle_bytes_written"),
                     tm["Shuffle Write Metrics"]["Shuffle Records Written"]
                       .alias("shuffle_records_written"))
             .alias("shuffle_write_metrics"))).alias("task_metrics"))
