-- uses: enriched_transactions
SELECT lifecycle_stage, transaction_type, transactions, revenue,
       revenue / sum(revenue) OVER (PARTITION BY lifecycle_stage) AS revenue_share
FROM (SELECT lifecycle_stage, transaction_type, CAST(count(*) AS BIGINT) AS transactions,
             round(sum(amount), 2) AS revenue
      FROM enriched_transactions WHERE amount > 0
      GROUP BY lifecycle_stage, transaction_type) m
