-- uses: stage_metrics
SELECT app_id, kind, CAST(rank AS INTEGER) AS rank, stage_id, stage_attempt, value
FROM (SELECT app_id, 'slowest' AS kind, stage_id, stage_attempt, duration_ms AS value,
             row_number() OVER (PARTITION BY app_id ORDER BY duration_ms DESC NULLS LAST,
                                stage_id, stage_attempt) AS rank
      FROM stage_metrics
      UNION ALL
      SELECT app_id, 'shuffle_heaviest', stage_id, stage_attempt, shuffle_write_bytes,
             row_number() OVER (PARTITION BY app_id ORDER BY shuffle_write_bytes DESC NULLS LAST,
                                stage_id, stage_attempt)
      FROM stage_metrics) r
WHERE rank <= 3
