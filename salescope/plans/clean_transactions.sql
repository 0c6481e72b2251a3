-- One row per transaction id: the first by raw timestamp text, parsed amount,
-- customer_id, product_id and category, each ascending with NULLs last.
SELECT transaction_id, customer_id, product_id, category, amount_value AS amount, "timestamp",
       transaction_date,
       CASE WHEN amount_value > 1000 THEN 'high_value'
            WHEN amount_value > 100 THEN 'medium_value'
            ELSE 'small_value' END AS transaction_type,
       CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY "timestamp" ASC NULLS LAST, amount_value ASC NULLS LAST,
                    customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                    category ASC NULLS LAST, amount ASC NULLS LAST) AS keep_rank
  FROM (
    SELECT transaction_id, customer_id, product_id, category, amount, "timestamp",
           CASE WHEN regexp_matches(amount, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$')
                THEN TRY_CAST(amount AS DOUBLE) END AS amount_value,
           CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
                WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime("timestamp", '%Y-%m-%d') END AS transaction_date
    FROM purchase_feed) parsed
) ranked
WHERE keep_rank = 1
