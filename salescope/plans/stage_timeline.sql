-- uses: stage_metrics
SELECT app_id,
       CAST(row_number() OVER (PARTITION BY app_id ORDER BY start_ms, stage_id, stage_attempt) AS INTEGER) AS seq,
       stage_id, stage_attempt,
       start_ms - min(start_ms) OVER (PARTITION BY app_id) AS start_offset_ms,
       duration_ms,
       start_ms - max(end_ms) OVER (PARTITION BY app_id ORDER BY start_ms, stage_id, stage_attempt
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_ms
FROM stage_metrics
