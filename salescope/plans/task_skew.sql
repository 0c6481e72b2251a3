-- uses: task_events
WITH m AS (SELECT app_id, stage_id, stage_attempt, CAST(count(*) AS BIGINT) AS tasks,
                  CAST(quantile_disc(run_ms, 0.5) AS BIGINT) AS median_run_ms, max(run_ms) AS max_run_ms
           FROM task_events WHERE run_ms IS NOT NULL GROUP BY app_id, stage_id, stage_attempt)
SELECT m.app_id, m.stage_id, m.stage_attempt, m.tasks, m.median_run_ms, m.max_run_ms,
       CAST(m.max_run_ms AS DOUBLE) / nullif(m.median_run_ms, 0) AS skew_ratio,
       (SELECT CAST(count(*) AS BIGINT) FROM task_events t
        WHERE t.app_id IS NOT DISTINCT FROM m.app_id AND t.stage_id IS NOT DISTINCT FROM m.stage_id
          AND t.stage_attempt IS NOT DISTINCT FROM m.stage_attempt
          AND t.run_ms > 3 * m.median_run_ms) AS stragglers
FROM m
