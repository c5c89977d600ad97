-- uses: clean_transactions
SELECT user_id, merchant, MIN(transaction_date) AS first_at, MAX(transaction_date) AS last_at, COUNT(*) AS row_count
FROM clean_transactions WHERE user_id IS NOT NULL GROUP BY 1, 2
