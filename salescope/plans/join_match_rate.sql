-- uses: clean_transactions
SELECT CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customer_feed
                                                   WHERE customer_id IS NOT NULL)) AS BIGINT) AS matched,
       100.0 * count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customer_feed
                                                      WHERE customer_id IS NOT NULL))
         / nullif(count(*), 0) AS match_rate
FROM clean_transactions
