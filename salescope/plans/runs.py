"""Run-analytics jobs over the event-log lines of many job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import runhealth
from salescope.operators import runlog as r
from salescope.plans import inputs
from salescope.session import materialize


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.listener_events(spark, data_dir)


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.task_events(_lines(spark, data_dir))


def _stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.stage_metrics(_tasks(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.run_summary(_lines(spark, data_dir), _tasks(spark, data_dir))


def task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finished task attempt, with run id, stage and metrics."""
    return _tasks(spark, data_dir)


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage attempt: tasks, failures, time span, I/O, CPU and memory."""
    return _stages(spark, data_dir)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: job, times, stages, tasks, shuffle, memory, success rate."""
    return _runs(spark, data_dir)


def stage_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per second of every stage attempt, banded."""
    return r.throughput(_stages(spark, data_dir))


def stage_shuffle_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle written over bytes read per stage attempt, banded, with alert."""
    return r.shuffle_ratio(_stages(spark, data_dir))


def bottleneck_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three slowest and most shuffle-heavy stage attempts of each run."""
    return r.bottlenecks(_stages(spark, data_dir))


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start offset, duration and gap of each run's stages."""
    return r.timeline(_stages(spark, data_dir))


def stage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage durations against the same job's recent runs."""
    lines = materialize(_lines(spark, data_dir))
    tasks = r.task_events(lines)
    return r.stage_regressions(r.stage_metrics(tasks), r.run_summary(lines, tasks))


def run_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run durations against the same job's recent runs."""
    return r.run_regressions(_runs(spark, data_dir))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose log has no application end."""
    return r.incomplete_runs(_lines(spark, data_dir))


def task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and retried tasks and rerun stages, with failure reasons."""
    return r.task_failures(_lines(spark, data_dir), _tasks(spark, data_dir))


def executor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, failures and busy time per executor of each run."""
    return r.executor_load(_tasks(spark, data_dir))


def executor_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and stage reruns that lost executors caused in each run."""
    return runhealth.executor_loss_impact(inputs.executor_events(spark, data_dir))


def executor_idle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the executor time that each job holds goes unused."""
    return runhealth.executor_idle_cost(inputs.executor_events(spark, data_dir))


def tasks_at_executor_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task that was running when its run lost an executor."""
    return runhealth.tasks_at_executor_loss(inputs.executor_events(spark, data_dir))


def run_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and mean tasks at once and the idle time of each run."""
    return runhealth.run_parallelism(_tasks(spark, data_dir))


def slow_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and failures of each machine against its peers on the same work."""
    return runhealth.slow_hosts(_tasks(spark, data_dir))


def cpu_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time over run time of every stage attempt."""
    return r.cpu_efficiency(_stages(spark, data_dir))


def task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, maximum and stragglers of task run times per stage attempt."""
    return r.task_skew(_tasks(spark, data_dir))


def memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage attempts that spilled, with peak memory and spill volume."""
    return r.memory_pressure(_tasks(spark, data_dir))


def task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate task run-time percentiles per stage attempt."""
    return r.task_duration_quantiles(_tasks(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle, throughput, failure and regression alerts per run and stage."""
    lines = materialize(_lines(spark, data_dir))
    tasks = materialize(r.task_events(lines))
    stages = r.stage_metrics(tasks)
    return r.performance_alerts(tasks, stages,
                                r.stage_regressions(stages, r.run_summary(lines, tasks)))
