-- uses: enriched_transactions
SELECT category,
       round(sum(amount) FILTER (WHERE transaction_type = 'high_value'), 2) AS high_value_revenue,
       round(sum(amount) FILTER (WHERE transaction_type = 'medium_value'), 2) AS medium_value_revenue,
       round(sum(amount) FILTER (WHERE transaction_type = 'small_value'), 2) AS small_value_revenue
FROM enriched_transactions
GROUP BY category
