WITH p AS (
  SELECT f.*,
         CASE WHEN regexp_matches(amount, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$')
              THEN TRY_CAST(amount AS DOUBLE) END AS x,
         CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN try_strptime("timestamp", '%Y-%m-%d') END AS t,
         row_number() OVER (PARTITION BY transaction_id
                            ORDER BY "timestamp" NULLS LAST,
                                     CASE WHEN regexp_matches(amount, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$')
                                          THEN TRY_CAST(amount AS DOUBLE) END NULLS LAST,
                                     customer_id NULLS LAST, product_id NULLS LAST,
                                     category NULLS LAST, amount NULLS LAST) AS rn
  FROM purchase_feed f)
SELECT transaction_id, customer_id, product_id, category, amount, "timestamp", reason
FROM (SELECT *, CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_id'
                     WHEN rn > 1 THEN 'duplicate'
                     WHEN x IS NULL OR isnan(x) THEN 'bad_amount'
                     WHEN x <= 0 THEN 'non_positive_amount'
                     WHEN t IS NULL THEN 'bad_timestamp'
                     WHEN category IS NULL OR category = '' THEN 'missing_category'
                     WHEN customer_id IS NULL OR customer_id NOT IN
                          (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
                       THEN 'unknown_customer' END AS reason
      FROM p) r
WHERE reason IS NOT NULL
