-- uses: stage_metrics
SELECT app_id, stage_id, stage_attempt, input_bytes, shuffle_write_bytes, ratio, band,
       coalesce(band = 'Bad', false) AS alert
FROM (SELECT *, CASE WHEN ratio IS NULL THEN NULL WHEN ratio < 1 THEN 'Good'
                     WHEN ratio <= 2 THEN 'Warning' ELSE 'Bad' END AS band
      FROM (SELECT app_id, stage_id, stage_attempt, input_bytes, shuffle_write_bytes,
                   CAST(shuffle_write_bytes AS DOUBLE) / nullif(input_bytes, 0) AS ratio
            FROM stage_metrics) s) b
