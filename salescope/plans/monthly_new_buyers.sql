-- uses: clean_transactions
SELECT year, month, CAST(count(*) AS BIGINT) AS new_buyers,
       round(sum(spent), 2) AS first_month_revenue
FROM (SELECT customer_id, year, month, sum(amount) AS spent,
             row_number() OVER (PARTITION BY customer_id ORDER BY year, month) AS n
      FROM clean_transactions
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
      GROUP BY customer_id, year, month) m
WHERE n = 1
GROUP BY year, month
