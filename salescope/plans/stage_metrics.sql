-- uses: task_events
SELECT app_id, min(app_name) AS app_name, stage_id, stage_attempt,
       CAST(count(*) AS BIGINT) AS tasks, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_tasks,
       min(launch_ms) AS start_ms, max(finish_ms) AS end_ms, max(finish_ms) - min(launch_ms) AS duration_ms,
       CAST(CASE WHEN sum(input_records) IS NULL AND sum(shuffle_read_records) IS NULL THEN NULL
                 ELSE coalesce(sum(input_records), 0) + coalesce(sum(shuffle_read_records), 0) END AS BIGINT)
         AS input_records,
       CAST(CASE WHEN sum(input_bytes) IS NULL AND sum(shuffle_read_bytes) IS NULL THEN NULL
                 ELSE coalesce(sum(input_bytes), 0) + coalesce(sum(shuffle_read_bytes), 0) END AS BIGINT)
         AS input_bytes,
       CAST(sum(shuffle_write_bytes) AS BIGINT) AS shuffle_write_bytes,
       CAST(sum(output_records) AS BIGINT) AS output_records,
       CAST(sum(run_ms) AS BIGINT) AS run_ms, CAST(sum(cpu_ns) AS BIGINT) AS cpu_ns,
       max(peak_memory_bytes) AS peak_memory_bytes
FROM task_events
GROUP BY app_id, stage_id, stage_attempt
