-- uses: enriched_transactions
SELECT CAST(transaction_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS transactions,
       round(sum(amount), 2) AS revenue
FROM enriched_transactions
GROUP BY CAST(transaction_date AS DATE)
