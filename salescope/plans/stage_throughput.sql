-- uses: stage_metrics
SELECT app_id, stage_id, stage_attempt, records, duration_ms, throughput,
       CASE WHEN throughput IS NULL THEN NULL WHEN throughput > 1000 THEN 'High'
            WHEN throughput >= 100 THEN 'Medium' ELSE 'Low' END AS band
FROM (SELECT app_id, stage_id, stage_attempt, input_records AS records, duration_ms,
             input_records / nullif(duration_ms / 1000.0, 0) AS throughput
      FROM stage_metrics) s
