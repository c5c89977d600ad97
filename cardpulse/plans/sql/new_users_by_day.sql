-- uses: clean_transactions
SELECT CAST(first_at AS DATE) AS first_day, merchant, COUNT(*) AS new_users
FROM (
  SELECT merchant, user_id, MIN(transaction_date) AS first_at
  FROM clean_transactions
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY merchant, user_id
) f
GROUP BY 1, 2
ORDER BY merchant, first_day
