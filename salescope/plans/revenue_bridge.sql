-- uses: clean_transactions
WITH spent AS (
  SELECT customer_id, year * 12 + month - 1 AS m, sum(amount) AS s FROM clean_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND isfinite(amount)
  GROUP BY ALL),
firsts AS (SELECT customer_id, min(m) AS first_m FROM spent GROUP BY customer_id),
months AS (SELECT DISTINCT m FROM spent),
pairs AS (
  SELECT m, customer_id, sum(s) AS s, sum(p) AS p FROM (
    SELECT m, customer_id, s, 0 AS p FROM spent
    UNION ALL SELECT m + 1, customer_id, 0, s FROM spent) GROUP BY m, customer_id)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month,
       round(sum(p), 2) AS previous_revenue,
       round(coalesce(sum(s) FILTER (first_m = m), 0), 2) AS new_revenue,
       round(coalesce(sum(s) FILTER (p = 0 AND first_m < m), 0), 2) AS returning_revenue,
       round(coalesce(sum(s - p) FILTER (p > 0 AND s > p), 0), 2) AS growth,
       round(coalesce(sum(s - p) FILTER (s > 0 AND s < p), 0), 2) AS decline,
       round(coalesce(sum(-p) FILTER (s = 0), 0), 2) AS lost_revenue,
       round(sum(s), 2) AS revenue
FROM pairs JOIN firsts USING (customer_id) SEMI JOIN months USING (m) GROUP BY m
