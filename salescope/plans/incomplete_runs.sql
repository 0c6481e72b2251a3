SELECT app_id, app_name, log_path, stages_completed, tasks_ended, last_line
FROM (SELECT regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                            '\.inprogress$', '') AS app_id,
             min(app_name) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
             min(log_path) AS log_path,
             CAST(count(DISTINCT stage_id) FILTER (WHERE event = 'SparkListenerStageCompleted') AS BIGINT)
               AS stages_completed,
             CAST(count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS BIGINT) AS tasks_ended,
             max(line_no) AS last_line,
             count(*) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS ends
      FROM listener_events GROUP BY 1) r
WHERE ends = 0
