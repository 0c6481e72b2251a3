-- uses: enriched_transactions
SELECT CAST(count(*) FILTER (WHERE transaction_type = 'high_value') AS BIGINT) AS high_value_transactions,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE transaction_type = 'high_value') AS DOUBLE) / nullif(count(*), 0)
         AS high_value_ratio
FROM enriched_transactions
