-- uses: enriched_transactions
SELECT transaction_id, customer_id, transaction_date, amount,
       round(sum(amount) OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS FIRST
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS running_total
FROM enriched_transactions
