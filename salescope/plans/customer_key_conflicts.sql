SELECT customer_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (customer_name, email, country, segment)) AS BIGINT) AS versions,
       list_filter([CASE WHEN count(DISTINCT customer_name) + max(CAST(customer_name IS NULL AS INT)) > 1 THEN 'customer_name' END,
                    CASE WHEN count(DISTINCT email) + max(CAST(email IS NULL AS INT)) > 1 THEN 'email' END,
                    CASE WHEN count(DISTINCT country) + max(CAST(country IS NULL AS INT)) > 1 THEN 'country' END,
                    CASE WHEN count(DISTINCT segment) + max(CAST(segment IS NULL AS INT)) > 1 THEN 'segment' END],
                   lambda x: x IS NOT NULL) AS conflicting_columns
FROM customer_feed
GROUP BY customer_id
HAVING count(*) > 1
