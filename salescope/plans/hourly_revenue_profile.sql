-- uses: clean_transactions
SELECT CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS weekday,
       CAST(hour(transaction_date) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS transactions, round(sum(amount), 2) AS revenue,
       round(sum(amount), 2) / count(*) AS avg_amount
FROM clean_transactions
WHERE transaction_date IS NOT NULL AND amount > 0 AND NOT isnan(amount)
GROUP BY 1, 2
