-- uses: clean_transactions
SELECT t.merchant, ca.name AS channel,
       CAST(SUM(t.spend_minor) AS DOUBLE) / 100 AS total_spend,
       COUNT(*) AS row_count,
       COUNT(DISTINCT t.user_id) AS user_count
FROM clean_transactions t
LEFT JOIN users u ON u.id = t.user_id
LEFT JOIN client_apps ca ON ca.client_id = u.client_id
GROUP BY 1, 2
