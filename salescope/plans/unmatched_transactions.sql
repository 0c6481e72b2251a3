-- uses: clean_transactions
SELECT * FROM clean_transactions t
WHERE t.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = t.customer_id)
