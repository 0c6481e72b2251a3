-- uses: task_events
SELECT t.app_id, t.stage_id, t.stage_attempt, t.failed_tasks, t.retried_tasks, t.fetch_failures,
       c.failure_reason
FROM (SELECT app_id, stage_id, stage_attempt,
             CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_tasks,
             CAST(count(*) FILTER (WHERE task_attempt > 0) AS BIGINT) AS retried_tasks,
             CAST(count(*) FILTER (WHERE end_reason = 'FetchFailed') AS BIGINT) AS fetch_failures
      FROM task_events GROUP BY app_id, stage_id, stage_attempt) t
LEFT JOIN (SELECT regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1),
                                                '^events_[0-9]+_', ''), '\.inprogress$', '') AS app_id,
                  CAST(stage_id AS INTEGER) AS stage_id, CAST(stage_attempt AS INTEGER) AS stage_attempt,
                  min(stage_info.failure_reason) AS failure_reason
           FROM listener_events WHERE event = 'SparkListenerStageCompleted' GROUP BY 1, 2, 3) c
  ON t.app_id = c.app_id AND t.stage_id = c.stage_id AND t.stage_attempt = c.stage_attempt
WHERE t.failed_tasks > 0 OR t.retried_tasks > 0 OR t.stage_attempt > 0
