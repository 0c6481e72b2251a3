-- uses: clean_transactions
SELECT 'category' AS column_name, category AS value, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM clean_transactions) AS share
FROM clean_transactions GROUP BY category
UNION ALL
SELECT 'transaction_type', transaction_type, CAST(count(*) AS BIGINT),
       count(*) / (SELECT count(*) FROM clean_transactions)
FROM clean_transactions GROUP BY transaction_type
