-- uses: testers
-- Users that are no testers, with the name of their app and whether they gave consent.
SELECT id, external_id, date_joined,
       (SELECT min(name) FROM client_apps WHERE client_apps.client_id = users.client_id) AS app,
       id IN (SELECT user_id FROM consents) AS gave_consent
FROM users
WHERE id NOT IN (SELECT user_id FROM testers)
