-- uses: clean_transactions
SELECT CAST(transaction_date AS DATE) AS transaction_day, merchant, COUNT(DISTINCT user_id) AS user_count
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
