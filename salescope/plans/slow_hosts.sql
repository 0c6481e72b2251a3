-- uses: task_events
WITH named AS (SELECT * FROM task_events WHERE host IS NOT NULL),
timed AS (SELECT host, run_ms, concat_ws('|', app_id, coalesce(CAST(stage_id AS VARCHAR), '-'),
                                         coalesce(CAST(stage_attempt AS VARCHAR), '-')) AS stage
          FROM named WHERE NOT failed AND run_ms IS NOT NULL),
stages AS (SELECT stage, avg(run_ms) AS mean_ms FROM timed GROUP BY stage
           HAVING count(DISTINCT host) > 1),
speed AS (SELECT host, sum(run_ms) AS busy, sum(mean_ms) AS expected
          FROM timed JOIN stages USING (stage) GROUP BY host)
SELECT host, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       count(*) FILTER (failed) / count(*) AS failure_rate,
       CAST(coalesce(any_value(busy), 0) AS BIGINT) AS busy_ms,
       coalesce(any_value(expected), 0.0) AS expected_ms,
       any_value(busy) / nullif(any_value(expected), 0) AS slowdown
FROM named LEFT JOIN speed USING (host) GROUP BY host
