-- uses: enriched_transactions, customer_aggregations, category_aggregations, country_aggregations, segment_aggregations, product_analytics, daily_revenue, email_domain_aggregations
SELECT report, report_total, source_total, round(report_total - source_total, 2) AS difference,
       coalesce(NOT isnan(round(report_total - source_total, 2))
                AND abs(round(report_total - source_total, 2)) <= 0.01 * n, false) AS balanced
FROM (SELECT 'customer_aggregations' AS report, round(sum(total_amount), 2) AS report_total,
             count(*) AS n FROM customer_aggregations
      UNION ALL SELECT 'category_aggregations', round(sum(revenue), 2), count(*) FROM category_aggregations
      UNION ALL SELECT 'country_aggregations', round(sum(revenue), 2), count(*) FROM country_aggregations
      UNION ALL SELECT 'segment_aggregations', round(sum(revenue), 2), count(*) FROM segment_aggregations
      UNION ALL SELECT 'product_analytics', round(sum(revenue), 2), count(*) FROM product_analytics
      UNION ALL SELECT 'daily_revenue', round(sum(revenue), 2), count(*) FROM daily_revenue
      UNION ALL SELECT 'email_domain_aggregations', round(sum(domain_revenue), 2), count(*)
                FROM email_domain_aggregations) r,
     (SELECT round(sum(amount), 2) AS source_total FROM enriched_transactions) s
