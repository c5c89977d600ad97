-- uses: clean_transactions
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, merchant,
       COUNT(DISTINCT user_id) AS user_count
FROM clean_transactions
WHERE transaction_date BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2200-01-01 00:00:00'
GROUP BY 1, 2
