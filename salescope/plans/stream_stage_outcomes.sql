WITH lines AS (
  SELECT * EXCLUDE (app_id), regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                           '\.inprogress$', '') AS app_id
  FROM listener_events
  WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL),
ended AS (
  SELECT app_id, stage_id, stage_attempt, max(stage_info.completion_time) AS completed_ms,
         bool_or(stage_info.failure_reason IS NOT NULL) AS failed
  FROM lines WHERE event = 'SparkListenerStageCompleted' GROUP BY ALL)
SELECT app_id, stage_id, stage_attempt, min(stage_info.submission_time) AS submitted_ms,
       any_value(completed_ms) AS completed_ms,
       CASE WHEN any_value(failed) IS NULL THEN 'open' WHEN any_value(failed) THEN 'failed' ELSE 'completed' END AS outcome
FROM lines LEFT JOIN ended USING (app_id, stage_id, stage_attempt)
WHERE event = 'SparkListenerStageSubmitted' GROUP BY app_id, stage_id, stage_attempt
