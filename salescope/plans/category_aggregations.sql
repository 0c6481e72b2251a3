-- uses: enriched_transactions
SELECT category, CAST(count(*) AS BIGINT) AS transactions, round(sum(amount), 2) AS revenue,
       round(sum(amount), 2) / count(amount) AS avg_amount,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM enriched_transactions
GROUP BY category
