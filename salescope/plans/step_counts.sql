-- uses: enriched_transactions, product_leaderboard
SELECT CAST(step_no AS INTEGER) AS step_no, step, rows_in, rows_out, rows_in - rows_out AS rows_lost,
       round(100.0 * (rows_in - rows_out) / nullif(rows_in, 0), 2) AS loss_pct
FROM (SELECT step_no, step, CAST(rows_out AS BIGINT) AS rows_out,
             CAST(coalesce(lag(rows_out) OVER (ORDER BY step_no), rows_out) AS BIGINT) AS rows_in
      FROM (SELECT 1 AS step_no, 'load' AS step, (SELECT count(*) FROM purchase_feed) AS rows_out
            UNION ALL SELECT 2, 'dedup', (SELECT count(*) FROM clean_transactions)
            UNION ALL SELECT 3, 'enrich', (SELECT count(*) FROM enriched_transactions)
            UNION ALL SELECT 4, 'category_not_null',
                             (SELECT count(*) FROM enriched_transactions WHERE category IS NOT NULL)
            UNION ALL SELECT 5, 'amount_positive',
                             (SELECT count(*) FROM enriched_transactions
                              WHERE category IS NOT NULL AND amount > 0)
            UNION ALL SELECT 6, 'aggregate',
                             (SELECT count(*) FROM (SELECT 1 FROM enriched_transactions
                                                    WHERE category IS NOT NULL AND amount > 0
                                                    GROUP BY category, product_id, country) g)
            UNION ALL SELECT 7, 'min_units',
                             (SELECT count(*) FROM (SELECT 1 FROM enriched_transactions
                                                    WHERE category IS NOT NULL AND amount > 0
                                                    GROUP BY category, product_id, country
                                                    HAVING count(*) >= 3) g)
            UNION ALL SELECT 8, 'top_n', (SELECT count(*) FROM product_leaderboard)) s) c
