-- uses: clean_transactions
SELECT transaction_id, COUNT(*) AS row_count, COUNT(DISTINCT id) AS id_count, COUNT(DISTINCT merchant) AS merchant_count
FROM clean_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) >= 2
