-- uses: clean_transactions
SELECT year, month, category, CAST(count(*) AS BIGINT) AS transactions,
       round(sum(amount), 2) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM clean_transactions
WHERE year IS NOT NULL AND amount > 0
GROUP BY year, month, category
