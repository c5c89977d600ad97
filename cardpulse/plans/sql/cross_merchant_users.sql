-- uses: clean_transactions
WITH um AS (SELECT DISTINCT user_id, merchant FROM clean_transactions WHERE user_id IS NOT NULL)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, COUNT(*) AS shared_users
FROM um a JOIN um b ON a.user_id = b.user_id AND a.merchant < b.merchant
GROUP BY 1, 2
