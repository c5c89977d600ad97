-- uses: clean_transactions
WITH d AS (
  SELECT CAST(transaction_date AS DATE) AS transaction_day, merchant, COUNT(transaction_id) AS transaction_count
  FROM clean_transactions
  WHERE transaction_date BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2200-01-01 00:00:00'
  GROUP BY 1, 2
)
SELECT a.transaction_day, a.merchant, a.transaction_count,
       (SELECT CAST(SUM(b.transaction_count) AS BIGINT) FROM d b
         WHERE b.merchant = a.merchant
           AND b.transaction_day BETWEEN a.transaction_day - 6 AND a.transaction_day) AS rolling_count
FROM d a
