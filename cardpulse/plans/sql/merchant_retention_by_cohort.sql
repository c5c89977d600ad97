-- uses: clean_transactions
WITH months AS (
  SELECT DISTINCT merchant, user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
  FROM clean_transactions
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (
  SELECT merchant, user_id, MIN(activity_month) AS cohort_month FROM months GROUP BY 1, 2
),
sizes AS (
  SELECT merchant, cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1, 2
)
SELECT m.merchant, f.cohort_month, m.activity_month, s.cohort_size, COUNT(*) AS active_users,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM months m
JOIN firsts f ON f.merchant = m.merchant AND f.user_id = m.user_id
JOIN sizes s ON s.merchant = f.merchant AND s.cohort_month = f.cohort_month
WHERE m.activity_month > f.cohort_month
GROUP BY m.merchant, f.cohort_month, m.activity_month, s.cohort_size
