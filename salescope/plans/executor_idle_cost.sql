WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '^events_[0-9]+_', ''),
                           '\.inprogress$', '') AS app_id
  FROM executor_events),
runs AS (SELECT app_id, min(app_name) FILTER (event = 'SparkListenerApplicationStart') AS app_name,
                greatest(max(event_time_ms), max(finish_time)) AS last_ms FROM lines GROUP BY app_id),
held AS (
  SELECT app_id, executor_id, app_name, added, greatest(added, coalesce(removed, last_ms)) AS until
  FROM (SELECT app_id, executor_id,
               min(event_time_ms) FILTER (event = 'SparkListenerExecutorAdded') AS added,
               max(event_time_ms) FILTER (event = 'SparkListenerExecutorRemoved') AS removed
        FROM lines WHERE executor_id IS NOT NULL GROUP BY app_id, executor_id) JOIN runs USING (app_id)
  WHERE added IS NOT NULL),
spans AS (
  SELECT app_id, executor_id, greatest(launch_time, added) AS a, least(finish_time, until) AS b
  FROM lines JOIN held USING (app_id, executor_id)
  WHERE event = 'SparkListenerTaskEnd' AND launch_time IS NOT NULL AND finish_time IS NOT NULL),
-- Each task adds the time by which it outlasts all that began before it.
fresh AS (
  SELECT app_id, executor_id, greatest(b - greatest(a, coalesce(max(b) OVER (
           PARTITION BY app_id, executor_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)), 0) AS ms
  FROM spans WHERE b > a),
busy AS (SELECT app_id, executor_id, sum(ms) AS ms FROM fresh GROUP BY app_id, executor_id)
SELECT h.app_name, count(DISTINCT app_id) AS runs, count(*) AS executors,
       CAST(sum(until - added) AS BIGINT) AS held_ms, CAST(coalesce(sum(ms), 0) AS BIGINT) AS busy_ms,
       1 - coalesce(sum(ms), 0) / nullif(sum(until - added), 0) AS idle_share
FROM held h LEFT JOIN busy USING (app_id, executor_id) GROUP BY h.app_name
