WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                           '\.inprogress$', '') AS app_id
  FROM executor_events),
lost AS (SELECT app_id, executor_id, min(line_no) AS lost_at FROM lines
         WHERE event = 'SparkListenerExecutorRemoved' AND executor_id IS NOT NULL
           AND removed_reason IS DISTINCT FROM 'Executor killed by driver.'
         GROUP BY app_id, executor_id),
ends AS (SELECT l.app_id, l.line_no, l.task_end_reason, x.lost_at FROM lines l
         LEFT JOIN lost x ON l.app_id = x.app_id AND l.blamed_executor_id = x.executor_id
         WHERE l.event = 'SparkListenerTaskEnd'),
fetches AS (SELECT app_id, line_no, coalesce(lost_at < line_no, false) AS by_loss FROM ends
            WHERE task_end_reason = 'FetchFailed'),
reruns AS (SELECT s.app_id, s.num_tasks FROM lines s
           ASOF JOIN fetches f ON s.app_id = f.app_id AND s.line_no > f.line_no
           WHERE s.event = 'SparkListenerStageSubmitted' AND s.stage_attempt > 0 AND f.by_loss)
SELECT app_id, min(app_name) FILTER (event = 'SparkListenerApplicationStart') AS app_name,
       (SELECT count(*) FROM lost x WHERE x.app_id = l.app_id) AS lost_executors,
       (SELECT count(*) FROM ends e WHERE e.app_id = l.app_id AND lost_at IS NOT NULL
         AND task_end_reason = 'ExecutorLostFailure') AS lost_tasks,
       (SELECT count(*) FROM fetches f WHERE f.app_id = l.app_id AND by_loss) AS fetch_failures,
       (SELECT count(*) FROM reruns r WHERE r.app_id = l.app_id) AS stage_reruns,
       CAST(coalesce((SELECT sum(num_tasks) FROM reruns r WHERE r.app_id = l.app_id), 0) AS BIGINT) AS rerun_tasks
FROM lines l GROUP BY app_id
