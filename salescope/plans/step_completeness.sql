-- uses: step_counts
SELECT step_no, step, rows_in, rows_out, completeness,
       CASE WHEN completeness IS NULL THEN NULL
            WHEN completeness > 95 THEN 'Good'
            WHEN completeness >= 90 THEN 'Warning'
            ELSE 'Failed' END AS status
FROM (SELECT step_no, step, rows_in, rows_out,
             round(100.0 * rows_out / nullif(rows_in, 0), 2) AS completeness
      FROM step_counts) s
