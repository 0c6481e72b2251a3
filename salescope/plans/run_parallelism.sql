-- uses: task_events
WITH timed AS (SELECT * FROM task_events WHERE finish_ms > launch_ms),
changes AS (
  SELECT app_id, ms, sum(d) AS d FROM (
    SELECT app_id, launch_ms AS ms, 1 AS d FROM timed
    UNION ALL SELECT app_id, finish_ms, -1 FROM timed) GROUP BY app_id, ms),
levels AS (
  SELECT app_id, sum(d) OVER w AS running, coalesce(lead(ms) OVER w - ms, 0) AS lasts
  FROM changes WINDOW w AS (PARTITION BY app_id ORDER BY ms)),
usage AS (
  SELECT app_id, max(running) AS peak, sum(lasts) FILTER (running > 0) AS busy,
         coalesce(sum(lasts) FILTER (running = 0), 0) AS idle
  FROM levels GROUP BY app_id),
runs AS (SELECT app_id, min(app_name) AS app_name, count(*) AS tasks,
                sum(finish_ms - launch_ms) AS task_ms FROM timed GROUP BY app_id)
SELECT app_id, app_name, tasks, CAST(peak AS BIGINT) AS peak_tasks, CAST(busy AS BIGINT) AS busy_ms,
       CAST(idle AS BIGINT) AS idle_ms, task_ms / busy AS mean_tasks
FROM runs JOIN usage USING (app_id)
