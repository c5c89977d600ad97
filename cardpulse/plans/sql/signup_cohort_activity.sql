-- uses: clean_transactions
SELECT CAST(date_trunc('month', u.date_joined) AS DATE) AS cohort_month,
       CAST(date_trunc('month', t.transaction_date) AS DATE) AS activity_month,
       COUNT(DISTINCT t.user_id) AS active_users
FROM clean_transactions t
JOIN users u ON u.id = t.user_id
WHERE u.date_joined IS NOT NULL AND t.transaction_date IS NOT NULL
GROUP BY 1, 2
