-- uses: clean_transactions
SELECT CAST(transaction_date AS DATE) AS transaction_day, merchant,
       CAST(SUM(spend_minor) AS DOUBLE) / 100 AS total_spend, COUNT(*) AS row_count
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
