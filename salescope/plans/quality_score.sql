WITH b AS (SELECT min(min_value) AS lo, max(max_value) AS hi FROM field_specs
           WHERE table_name = 'purchase_feed' AND field = 'amount'),
p AS (SELECT f.*,
             CASE WHEN regexp_matches(amount, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$')
                  THEN TRY_CAST(amount AS DOUBLE) END AS x,
             CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                    THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime("timestamp", '%Y-%m-%d') END AS t
      FROM purchase_feed f),
r AS (SELECT row_number() OVER (PARTITION BY transaction_id
                                ORDER BY "timestamp" NULLS LAST, x NULLS LAST, customer_id NULLS LAST,
                                         product_id NULLS LAST, category NULLS LAST, amount NULLS LAST) AS rn,
             (transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR category IS NULL
              OR amount IS NULL OR "timestamp" IS NULL
              OR (amount IS NOT NULL AND x IS NULL) OR ("timestamp" IS NOT NULL AND t IS NULL)
              OR (x IS NOT NULL AND (isnan(x) OR x < b.lo OR x > b.hi))) AS issue
      FROM p, b),
s AS (SELECT CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE issue OR rn > 1) AS BIGINT) AS rows_with_issues FROM r)
SELECT rows, rows_with_issues, score,
       CASE WHEN score IS NULL THEN NULL WHEN score > 99 THEN 'Excellent'
            WHEN score >= 95 THEN 'Good' WHEN score >= 90 THEN 'Fair' ELSE 'Poor' END AS band
FROM (SELECT rows, rows_with_issues,
             round(100 * (1 - rows_with_issues / nullif(rows, 0)), 2) AS score FROM s) x
