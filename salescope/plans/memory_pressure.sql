-- uses: task_events
SELECT app_id, stage_id, stage_attempt, max(peak_memory_bytes) AS peak_memory_bytes,
       CAST(sum(memory_spilled_bytes) AS BIGINT) AS memory_spilled_bytes,
       CAST(sum(disk_spilled_bytes) AS BIGINT) AS disk_spilled_bytes,
       CAST(count(*) FILTER (WHERE memory_spilled_bytes > 0 OR disk_spilled_bytes > 0) AS BIGINT)
         AS spilling_tasks
FROM task_events
GROUP BY app_id, stage_id, stage_attempt
HAVING coalesce(sum(memory_spilled_bytes), 0) + coalesce(sum(disk_spilled_bytes), 0) > 0
