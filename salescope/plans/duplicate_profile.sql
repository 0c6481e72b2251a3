SELECT table_name, key_columns, rows, distinct_keys, rows - distinct_keys AS surplus_rows,
       round(100.0 * (rows - distinct_keys) / nullif(rows, 0), 2) AS surplus_pct
FROM (
  SELECT 'purchase_feed' AS table_name, 'transaction_id' AS key_columns,
         (SELECT count(*) FROM purchase_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM purchase_feed) d) AS distinct_keys
  UNION ALL
  SELECT 'purchase_feed', 'all_columns', (SELECT count(*) FROM purchase_feed),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_feed) d)
  UNION ALL
  SELECT 'customer_feed', 'customer_id', (SELECT count(*) FROM customer_feed),
         (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customer_feed) d)
  UNION ALL
  SELECT 'customer_feed', 'all_columns', (SELECT count(*) FROM customer_feed),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed) d)) p
