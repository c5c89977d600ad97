-- uses: clean_transactions
WITH m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, merchant,
         COUNT(DISTINCT user_id) AS user_count
  FROM clean_transactions
  WHERE transaction_date BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2200-01-01 00:00:00'
  GROUP BY 1, 2
)
SELECT a.transaction_month, a.merchant, a.user_count,
       COALESCE(b.user_count, 0) AS previous_count,
       a.user_count - COALESCE(b.user_count, 0) AS change
FROM m a
LEFT JOIN m b ON b.merchant = a.merchant AND b.transaction_month = CAST(a.transaction_month - INTERVAL 1 MONTH AS DATE)
