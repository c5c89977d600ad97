-- uses: clean_transactions
SELECT 'transactions_by_day' AS report, CAST(transaction_date AS DATE) AS period, merchant,
       COUNT(transaction_id) AS value
FROM clean_transactions
WHERE transaction_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
GROUP BY 1, 2, 3
UNION ALL
SELECT 'active_users_by_month', CAST(date_trunc('month', transaction_date) AS DATE), merchant,
       COUNT(DISTINCT user_id)
FROM clean_transactions
WHERE transaction_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
GROUP BY 1, 2, 3
