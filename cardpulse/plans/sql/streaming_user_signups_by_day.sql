WITH daily AS (
  SELECT CAST(u.date_joined AS DATE) AS creation_date,
         ca.name AS channel,
         ((ca.name = 'Harbour Bank Mobile' AND c.user_id IS NOT NULL) OR ca.name = 'Pocketline') AS consented,
         COUNT(DISTINCT CASE WHEN ca.name = 'Harbour Bank Mobile' THEN u.external_id
                             WHEN ca.name = 'Pocketline' THEN CAST(u.id AS VARCHAR) END) AS user_count
  FROM users u
  LEFT JOIN client_apps ca ON u.client_id = ca.client_id
  LEFT JOIN consents c ON c.user_id = u.id
  WHERE u.date_joined IS NOT NULL
    AND (NOT (u.email LIKE '%@pocketline%' OR u.email LIKE '%@testpocketline%' OR u.email LIKE '%@e2e.pocketline.example%')
         OR u.email IS NULL)
  GROUP BY 1, 2, 3
)
SELECT channel, creation_date, CAST(SUM(user_count) AS BIGINT) AS user_count
FROM daily WHERE channel IS NOT NULL
GROUP BY channel, creation_date
