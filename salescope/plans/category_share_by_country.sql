-- uses: enriched_transactions
SELECT country, category, round(s, 2) AS revenue,
       round(sum(s) OVER (PARTITION BY country), 2) AS country_revenue,
       round(s, 2) / round(sum(s) OVER (PARTITION BY country), 2) AS share
FROM (SELECT country, category, sum(amount) AS s
      FROM enriched_transactions
      WHERE category IS NOT NULL AND amount > 0 AND NOT isnan(amount)
      GROUP BY country, category) c
