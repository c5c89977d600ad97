WITH firsts AS (SELECT user_id, MIN(created) AS first_consent FROM consents GROUP BY user_id)
SELECT CAST(u.date_joined AS DATE) AS creation_date,
       COUNT(*) AS signups,
       COUNT(f.first_consent) AS consented,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(u.date_joined AS DATE), CAST(f.first_consent AS DATE)) = 0) AS same_day,
       AVG(date_diff('day', CAST(u.date_joined AS DATE), CAST(f.first_consent AS DATE))) AS avg_lag_days
FROM users u
JOIN client_apps ca ON ca.client_id = u.client_id AND ca.name = 'Harbour Bank Mobile'
LEFT JOIN firsts f ON f.user_id = u.id
WHERE CAST(u.date_joined AS DATE) < DATE '$as_of'
  AND NOT COALESCE(u.email LIKE '%@pocketline%' OR u.email LIKE '%@testpocketline%'
                   OR u.email LIKE '%@e2e.pocketline.example%', FALSE)
GROUP BY 1
ORDER BY 1
