-- uses: enriched_transactions
SELECT email_domain, CAST(count(transaction_id) AS BIGINT) AS domain_transactions,
       round(sum(amount), 2) AS domain_revenue
FROM enriched_transactions
GROUP BY email_domain
