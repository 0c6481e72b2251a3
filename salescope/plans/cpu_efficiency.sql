-- uses: stage_metrics
SELECT app_id, stage_id, stage_attempt, cpu_ns / 1000000.0 AS cpu_ms, run_ms,
       (cpu_ns / 1000000.0) / nullif(run_ms, 0) AS efficiency
FROM stage_metrics
