-- uses: task_events
WITH runs AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                        '\.inprogress$', '') AS app_id,
         min(app_name) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
         min(event_time_ms) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
         max(event_time_ms) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
         count(*) FILTER (WHERE event = 'SparkListenerApplicationEnd') > 0 AS completed
  FROM listener_events GROUP BY 1),
t AS (
  SELECT app_id, count(DISTINCT {"s": stage_id, "a": stage_attempt}) AS stages, count(*) AS tasks,
         count(*) FILTER (WHERE failed) AS failed_tasks,
         CAST(sum(shuffle_write_bytes) AS BIGINT) AS shuffle_write_bytes,
         max(peak_memory_bytes) AS peak_memory_bytes
  FROM task_events GROUP BY app_id)
SELECT r.app_id, r.app_name, r.start_ms, r.end_ms, r.end_ms - r.start_ms AS duration_ms, r.completed,
       CAST(coalesce(t.stages, 0) AS BIGINT) AS stages, CAST(coalesce(t.tasks, 0) AS BIGINT) AS tasks,
       CAST(coalesce(t.failed_tasks, 0) AS BIGINT) AS failed_tasks,
       t.shuffle_write_bytes, t.peak_memory_bytes,
       100.0 * (t.tasks - t.failed_tasks) / nullif(t.tasks, 0) AS success_rate
FROM runs r LEFT JOIN t ON r.app_id = t.app_id
