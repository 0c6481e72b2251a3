-- uses: enriched_transactions
SELECT category, product_id, country, unique_buyers, units_sold, total_revenue,
       total_revenue / units_sold AS avg_price, min_price, max_price, price_stddev,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY total_revenue DESC, product_id ASC NULLS LAST,
                                        country ASC NULLS LAST) AS revenue_rank
  FROM (
    SELECT category, product_id, country,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_buyers,
           CAST(count(*) AS BIGINT) AS units_sold,
           round(sum(amount), 2) AS total_revenue,
           min(amount) AS min_price, max(amount) AS max_price,
           round(stddev_samp(amount), 4) AS price_stddev
    FROM enriched_transactions
    WHERE category IS NOT NULL AND amount > 0
    GROUP BY category, product_id, country
    HAVING count(*) >= 3) groups
) ranked
WHERE revenue_rank <= 20
ORDER BY total_revenue DESC, units_sold DESC, category ASC NULLS LAST,
         product_id ASC NULLS LAST, country ASC NULLS LAST
