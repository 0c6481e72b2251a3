-- uses: enriched_transactions
SELECT country, CAST(country_rank AS INTEGER) AS country_rank, customer_id, transactions, revenue
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id ASC)
                  AS country_rank
      FROM (SELECT country, customer_id, CAST(count(*) AS BIGINT) AS transactions,
                   round(sum(amount), 2) AS revenue
            FROM enriched_transactions
            WHERE customer_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)
            GROUP BY country, customer_id) s) r
WHERE country_rank <= 10
