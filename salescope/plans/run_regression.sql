-- uses: run_summary
SELECT app_id, app_name, start_ms, duration_ms, baseline_ms,
       duration_ms / nullif(baseline_ms, 0) AS ratio, duration_ms > 2 * baseline_ms AS regression
FROM (SELECT *, avg(duration_ms) OVER (PARTITION BY app_name ORDER BY start_ms, app_id
                                       ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline_ms
      FROM run_summary WHERE completed AND app_name IS NOT NULL) r
