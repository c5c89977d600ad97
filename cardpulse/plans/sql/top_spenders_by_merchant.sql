-- uses: clean_transactions
SELECT merchant, user_id, total_spend, rank
FROM (
  SELECT merchant, user_id, CAST(SUM(spend_minor) AS DOUBLE) / 100 AS total_spend,
         CAST(RANK() OVER (PARTITION BY merchant ORDER BY SUM(spend_minor) DESC) AS INTEGER) AS rank
  FROM clean_transactions WHERE user_id IS NOT NULL GROUP BY merchant, user_id
) t
WHERE rank <= 10
