-- uses: enriched_transactions, customer_aggregations, category_aggregations, country_aggregations, segment_aggregations, product_analytics, daily_revenue
SELECT 'enriched_transactions' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM enriched_transactions
UNION ALL SELECT 'customer_aggregations', CAST(count(*) AS BIGINT) FROM customer_aggregations
UNION ALL SELECT 'category_aggregations', CAST(count(*) AS BIGINT) FROM category_aggregations
UNION ALL SELECT 'country_aggregations', CAST(count(*) AS BIGINT) FROM country_aggregations
UNION ALL SELECT 'segment_aggregations', CAST(count(*) AS BIGINT) FROM segment_aggregations
UNION ALL SELECT 'product_analytics', CAST(count(*) AS BIGINT) FROM product_analytics
UNION ALL SELECT 'daily_revenue', CAST(count(*) AS BIGINT) FROM daily_revenue
