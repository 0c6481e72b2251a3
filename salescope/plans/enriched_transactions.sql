-- uses: clean_transactions, clean_customers
SELECT t.customer_id, t.transaction_id, t.product_id, t.category, t.amount, t."timestamp",
       t.transaction_date, t.transaction_type, t.year, t.month, t.day,
       c.customer_name_clean, c.email_domain, c.lifecycle_stage, c.segment, c.country
FROM clean_transactions t
LEFT JOIN clean_customers c ON t.customer_id = c.customer_id
