-- uses: clean_transactions
SELECT merchant, CAST(s AS DOUBLE) / 100 AS total_spend, CAST(s AS DOUBLE) / SUM(s) OVER () AS share
FROM (
  SELECT merchant, SUM(spend_minor) AS s
  FROM clean_transactions
  WHERE transaction_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
  GROUP BY merchant
) t
