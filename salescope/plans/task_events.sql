WITH names AS (SELECT log_path, min(app_name) AS app_name FROM listener_events
               WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path)
SELECT regexp_replace(regexp_replace(regexp_extract(e.log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                      '\.inprogress$', '') AS app_id,
       n.app_name, CAST(e.stage_id AS INTEGER) AS stage_id,
       CAST(e.stage_attempt AS INTEGER) AS stage_attempt,
       CAST(e.task_info.task_id AS BIGINT) AS task_id,
       CAST(e.task_info.attempt AS INTEGER) AS task_attempt,
       CAST(e.task_info.launch_time AS BIGINT) AS launch_ms,
       CAST(e.task_info.finish_time AS BIGINT) AS finish_ms,
       e.task_info.failed AS failed, e.task_info.executor_id AS executor_id,
       e.task_info.host AS host, e.task_end_reason AS end_reason,
       e.task_metrics.executor_run_time AS run_ms, e.task_metrics.executor_cpu_time AS cpu_ns,
       e.task_metrics.peak_execution_memory AS peak_memory_bytes,
       e.task_metrics.memory_bytes_spilled AS memory_spilled_bytes,
       e.task_metrics.disk_bytes_spilled AS disk_spilled_bytes,
       e.task_metrics.input_metrics.records_read AS input_records,
       e.task_metrics.input_metrics.bytes_read AS input_bytes,
       e.task_metrics.output_metrics.records_written AS output_records,
       e.task_metrics.output_metrics.bytes_written AS output_bytes,
       e.task_metrics.shuffle_read_metrics.total_records_read AS shuffle_read_records,
       e.task_metrics.shuffle_read_metrics.local_bytes_read
         + e.task_metrics.shuffle_read_metrics.remote_bytes_read AS shuffle_read_bytes,
       e.task_metrics.shuffle_write_metrics.shuffle_bytes_written AS shuffle_write_bytes
FROM listener_events e LEFT JOIN names n ON e.log_path = n.log_path
WHERE e.event = 'SparkListenerTaskEnd'
