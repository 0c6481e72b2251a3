-- uses: clean_transactions
WITH held AS (
  SELECT DISTINCT customer_id, year, month, day, category FROM clean_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND category IS NOT NULL AND amount > 0),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, year, month, day FROM held) d),
single AS (SELECT category, count(*) AS n FROM held GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n
  FROM held a JOIN held b USING (customer_id, year, month, day)
  WHERE a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, CAST(a.n AS BIGINT) AS baskets_a, CAST(b.n AS BIGINT) AS baskets_b,
       CAST(p.n AS BIGINT) AS baskets_together, p.n * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b, total
