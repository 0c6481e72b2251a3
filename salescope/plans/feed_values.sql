-- Every raw value of both feeds as (table_name, field, value).
  SELECT 'purchase_feed' AS table_name, 'transaction_id' AS field, CAST("transaction_id" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'purchase_feed' AS table_name, 'customer_id' AS field, CAST("customer_id" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'purchase_feed' AS table_name, 'product_id' AS field, CAST("product_id" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'purchase_feed' AS table_name, 'category' AS field, CAST("category" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'purchase_feed' AS table_name, 'amount' AS field, CAST("amount" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'purchase_feed' AS table_name, 'timestamp' AS field, CAST("timestamp" AS VARCHAR) AS value FROM purchase_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'customer_id' AS field, CAST("customer_id" AS VARCHAR) AS value FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'customer_name' AS field, CAST("customer_name" AS VARCHAR) AS value FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'email' AS field, CAST("email" AS VARCHAR) AS value FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'country' AS field, CAST("country" AS VARCHAR) AS value FROM customer_feed
  UNION ALL
  SELECT 'customer_feed' AS table_name, 'segment' AS field, CAST("segment" AS VARCHAR) AS value FROM customer_feed
