-- uses: stage_metrics, run_summary
SELECT app_id, app_name, stage_id, run_start_ms, duration_ms, baseline_ms,
       duration_ms / nullif(baseline_ms, 0) AS ratio,
       CASE WHEN baseline_ms IS NULL OR baseline_ms = 0 THEN NULL
            ELSE duration_ms > 2 * baseline_ms END AS regression
FROM (SELECT *, CASE WHEN app_name IS NOT NULL THEN
                  avg(duration_ms) OVER (PARTITION BY app_name, stage_id ORDER BY run_start_ms, app_id
                                         ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS baseline_ms
      FROM (SELECT s.app_id, min(s.app_name) AS app_name, s.stage_id, r.start_ms AS run_start_ms,
                   max(s.end_ms) - min(s.start_ms) AS duration_ms
            FROM stage_metrics s LEFT JOIN run_summary r ON s.app_id = r.app_id
            GROUP BY s.app_id, s.stage_id, r.start_ms) p) b
