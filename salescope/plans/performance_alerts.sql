-- uses: stage_metrics, stage_shuffle_ratio, stage_throughput, stage_regression, task_events
SELECT DISTINCT a.app_id, n.app_name, a.stage_id, a.alert
FROM (SELECT app_id, stage_id, 'shuffle_bad' AS alert FROM stage_shuffle_ratio WHERE band = 'Bad'
      UNION ALL SELECT app_id, stage_id, 'low_throughput' FROM stage_throughput WHERE band = 'Low'
      UNION ALL SELECT app_id, stage_id, 'task_failures' FROM stage_metrics WHERE failed_tasks > 0
      UNION ALL SELECT app_id, stage_id, 'regression' FROM stage_regression WHERE regression) a
LEFT JOIN (SELECT app_id, min(app_name) AS app_name FROM task_events GROUP BY app_id) n
  ON a.app_id = n.app_id
