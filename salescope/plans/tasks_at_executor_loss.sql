WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                           '\.inprogress$', '') AS app_id
  FROM executor_events)
SELECT l.app_id, l.executor_id AS lost_executor_id, l.event_time_ms AS lost_ms, t.task_id, t.stage_id,
       t.stage_attempt, l.event_time_ms - t.launch_time AS ran_ms,
       coalesce(t.executor_id = l.executor_id, false) AS on_lost_executor, t.task_end_reason
FROM lines l JOIN lines t ON t.app_id = l.app_id AND t.launch_time <= l.event_time_ms
                         AND l.event_time_ms < t.finish_time
WHERE l.event = 'SparkListenerExecutorRemoved'
  AND l.removed_reason IS DISTINCT FROM 'Executor killed by driver.' AND t.event = 'SparkListenerTaskEnd'
