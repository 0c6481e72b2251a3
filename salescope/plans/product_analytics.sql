-- uses: enriched_transactions
SELECT product_id, transactions, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER)
         AS revenue_row_number,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_dense_rank
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS transactions,
             round(sum(amount), 2) AS revenue
      FROM enriched_transactions GROUP BY product_id) p
