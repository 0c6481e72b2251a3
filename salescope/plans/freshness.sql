-- uses: clean_transactions
SELECT TIMESTAMP '2027-01-01 00:00:00' AS as_of, latest_transaction,
       epoch(TIMESTAMP '2027-01-01 00:00:00' - latest_transaction) / 3600.0 AS age_hours,
       future_rows, undated_rows
FROM (SELECT max(transaction_date) FILTER (WHERE transaction_date <= TIMESTAMP '2027-01-01 00:00:00')
               AS latest_transaction,
             CAST(count(*) FILTER (WHERE transaction_date > TIMESTAMP '2027-01-01 00:00:00') AS BIGINT)
               AS future_rows,
             CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS undated_rows
      FROM clean_transactions) f
