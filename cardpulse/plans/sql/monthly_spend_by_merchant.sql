-- uses: clean_transactions
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, merchant,
       CAST(SUM(spend_minor) AS DOUBLE) / 100 AS total_spend,
       CAST(SUM(spend_minor) AS DOUBLE) / COUNT(*) / 100 AS average_spend,
       COUNT(*) AS row_count
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
