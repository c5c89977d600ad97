-- Tester accounts: email contains one of the tester markers (case-sensitive).
SELECT id AS user_id, email
FROM users
WHERE email LIKE '%@pocketline%' OR email LIKE '%@testpocketline%' OR email LIKE '%@e2e.pocketline.example%'
