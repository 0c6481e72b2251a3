-- uses: clean_transactions
SELECT product_id, CAST(count(*) AS BIGINT) AS categories, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(category, (-n, category)) AS main_category,
       max(n) / sum(n) AS main_share
FROM (SELECT product_id, category, count(*) AS n FROM clean_transactions
      WHERE product_id IS NOT NULL AND category IS NOT NULL
      GROUP BY product_id, category) p
GROUP BY product_id
HAVING count(*) > 1
