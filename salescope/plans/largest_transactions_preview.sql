-- uses: clean_transactions
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transaction_id ASC NULLS LAST) AS INTEGER)
         AS preview_rank,
       transaction_id, customer_id, product_id, category, amount, transaction_date
FROM clean_transactions
WHERE amount IS NOT NULL AND NOT isnan(amount)
ORDER BY amount DESC, transaction_id ASC NULLS LAST
LIMIT 5
