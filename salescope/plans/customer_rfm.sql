-- uses: clean_transactions
SELECT r.customer_id, r.last_purchase,
       CAST(floor(epoch(TIMESTAMP '2027-01-01 00:00:00' - r.last_purchase) / 86400) AS INTEGER)
         AS recency_days,
       r.frequency, r.monetary,
       r.customer_id IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
         AS known_customer
FROM (SELECT customer_id, max(transaction_date) AS last_purchase,
             CAST(count(*) AS BIGINT) AS frequency, round(sum(amount), 2) AS monetary
      FROM clean_transactions
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        AND transaction_date <= TIMESTAMP '2027-01-01 00:00:00'
        AND amount > 0 AND NOT isnan(amount)
      GROUP BY customer_id) r
