-- uses: enriched_transactions
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions,
       round(sum(amount), 2) AS total_amount,
       round(sum(amount), 2) / count(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM enriched_transactions
GROUP BY customer_id
