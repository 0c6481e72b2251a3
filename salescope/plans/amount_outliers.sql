-- uses: clean_transactions
WITH v AS (SELECT transaction_id, category, amount FROM clean_transactions
           WHERE category IS NOT NULL AND amount > 0 AND NOT isnan(amount)),
med AS (SELECT category, median(amount) AS median_amount FROM v GROUP BY category),
dev AS (SELECT v.*, med.median_amount, abs(v.amount - med.median_amount) AS d
        FROM v JOIN med USING (category)),
mad AS (SELECT category, median(d) AS mad FROM dev GROUP BY category)
SELECT transaction_id, category, amount, median_amount, mad, d / mad AS robust_score
FROM dev JOIN mad USING (category)
WHERE mad > 0 AND d > 5 * mad
