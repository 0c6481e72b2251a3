-- uses: clean_transactions
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id ASC NULLS LAST) AS INTEGER) AS skew_rank,
       customer_id, rows,
       rows / ((SELECT count(*) FROM clean_transactions)
               / (SELECT count(DISTINCT coalesce(customer_id, chr(0)) ) FROM clean_transactions))
         AS skew_ratio,
       rows / (SELECT count(*) FROM clean_transactions) AS share
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM clean_transactions
      GROUP BY customer_id) k
ORDER BY rows DESC, customer_id ASC NULLS LAST
LIMIT 20
