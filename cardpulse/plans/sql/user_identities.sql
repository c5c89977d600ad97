SELECT u.id AS user_id, ca.name AS channel,
       CASE WHEN ca.name = 'Harbour Bank Mobile' THEN u.external_id
            WHEN ca.name = 'Pocketline' THEN CAST(u.id AS VARCHAR) END AS identity,
       ((ca.name = 'Harbour Bank Mobile' AND EXISTS (SELECT 1 FROM consents c WHERE c.user_id = u.id))
        OR ca.name = 'Pocketline') AS consented,
       COALESCE(u.email LIKE '%@pocketline%' OR u.email LIKE '%@testpocketline%'
                OR u.email LIKE '%@e2e.pocketline.example%', FALSE) AS is_tester
FROM users u
LEFT JOIN client_apps ca ON u.client_id = ca.client_id
