-- uses: enriched_transactions
WITH g AS (
  SELECT category, product_id, country,
         row_number() OVER (PARTITION BY category ORDER BY round(sum(amount), 2) DESC,
                            product_id ASC NULLS LAST, country ASC NULLS LAST) AS revenue_rank
  FROM enriched_transactions WHERE category IS NOT NULL AND amount > 0
  GROUP BY category, product_id, country HAVING count(*) >= 3)
SELECT e.transaction_id, e.customer_id, e.category, e.product_id, e.country,
       CASE WHEN e.category IS NULL THEN 'no_category'
            WHEN NOT coalesce(e.amount > 0, false) THEN 'not_positive'
            WHEN g.revenue_rank IS NULL THEN 'small_group'
            WHEN g.revenue_rank > 20 THEN 'below_top_n'
            ELSE 'kept' END AS outcome
FROM enriched_transactions e
LEFT JOIN g ON e.category IS NOT DISTINCT FROM g.category
           AND e.product_id IS NOT DISTINCT FROM g.product_id
           AND e.country IS NOT DISTINCT FROM g.country
           AND e.category IS NOT NULL AND e.amount > 0
