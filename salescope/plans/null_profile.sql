SELECT 'purchase_feed' AS table_name, 'transaction_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("transaction_id") AS BIGINT) AS null_count,
       (count(*) - count("transaction_id")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'purchase_feed' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("customer_id") AS BIGINT) AS null_count,
       (count(*) - count("customer_id")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'purchase_feed' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("product_id") AS BIGINT) AS null_count,
       (count(*) - count("product_id")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'purchase_feed' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("category") AS BIGINT) AS null_count,
       (count(*) - count("category")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'purchase_feed' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("amount") AS BIGINT) AS null_count,
       (count(*) - count("amount")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'purchase_feed' AS table_name, 'timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("timestamp") AS BIGINT) AS null_count,
       (count(*) - count("timestamp")) / nullif(count(*), 0) AS null_rate
FROM purchase_feed
UNION ALL
SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("customer_id") AS BIGINT) AS null_count,
       (count(*) - count("customer_id")) / nullif(count(*), 0) AS null_rate
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS table_name, 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("customer_name") AS BIGINT) AS null_count,
       (count(*) - count("customer_name")) / nullif(count(*), 0) AS null_rate
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("email") AS BIGINT) AS null_count,
       (count(*) - count("email")) / nullif(count(*), 0) AS null_rate
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("country") AS BIGINT) AS null_count,
       (count(*) - count("country")) / nullif(count(*), 0) AS null_rate
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS table_name, 'segment' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count("segment") AS BIGINT) AS null_count,
       (count(*) - count("segment")) / nullif(count(*), 0) AS null_rate
FROM customer_feed
