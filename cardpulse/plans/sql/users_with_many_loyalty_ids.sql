-- uses: clean_transactions
SELECT user_id, merchant, COUNT(DISTINCT loyalty_id) AS loyalty_id_count, COUNT(*) AS row_count
FROM clean_transactions WHERE user_id IS NOT NULL AND loyalty_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT loyalty_id) >= 2
