-- uses: task_events
SELECT app_id, executor_id, host, tasks, failed_tasks, busy_ms,
       CAST(busy_ms AS DOUBLE) / nullif(sum(busy_ms) OVER (PARTITION BY app_id), 0) AS busy_share
FROM (SELECT app_id, executor_id, min(host) AS host, CAST(count(*) AS BIGINT) AS tasks,
             CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_tasks,
             CAST(coalesce(sum(run_ms), 0) AS BIGINT) AS busy_ms
      FROM task_events GROUP BY app_id, executor_id) e
