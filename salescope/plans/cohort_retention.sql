-- uses: clean_transactions
WITH bought AS (
  SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM clean_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0),
firsts AS (SELECT customer_id, min(m) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS buyers FROM firsts GROUP BY cohort),
months AS (SELECT DISTINCT m FROM bought),
again AS (SELECT cohort, m, count(*) AS n FROM bought JOIN firsts USING (customer_id) GROUP BY cohort, m)
SELECT CAST(cohort // 12 AS INT) AS cohort_year, CAST(cohort % 12 + 1 AS INT) AS cohort_month,
       CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month,
       CAST(buyers AS BIGINT) AS cohort_buyers, CAST(coalesce(n, 0) AS BIGINT) AS returning_buyers,
       coalesce(n, 0) / buyers AS retention
FROM sizes JOIN months ON m > cohort LEFT JOIN again USING (cohort, m)
