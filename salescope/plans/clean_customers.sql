SELECT customer_id, customer_name, email, country, segment,
       upper(replace(customer_name, 'ß', 'ss')) AS customer_name_clean,
       string_split(email, '@')[2] AS email_domain,
       CASE WHEN segment = 'VIP' THEN 'high_value'
            WHEN segment = 'Regular' THEN 'active'
            ELSE 'at_risk' END AS lifecycle_stage
FROM customer_feed
