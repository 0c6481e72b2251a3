-- uses: enriched_transactions
SELECT CAST(transaction_date AS DATE) AS date, round(sum(amount), 2) AS daily_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       round(sum(amount), 2) / count(amount) AS avg_order_value
FROM enriched_transactions
WHERE transaction_date IS NOT NULL
GROUP BY CAST(transaction_date AS DATE)
