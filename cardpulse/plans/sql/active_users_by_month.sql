-- uses: clean_transactions
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, merchant,
       COUNT(DISTINCT user_id) AS user_count
FROM clean_transactions
WHERE transaction_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
GROUP BY 1, 2
ORDER BY merchant
