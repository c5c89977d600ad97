SELECT 'users.client_id' AS reference, COUNT(*) FILTER (WHERE s.client_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE s.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_apps t WHERE t.client_id = s.client_id)) AS dangling_rows
FROM users s
UNION ALL
SELECT 'consents.user_id', COUNT(*) FILTER (WHERE s.user_id IS NULL),
       COUNT(*) FILTER (WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users t WHERE t.id = s.user_id))
FROM consents s
UNION ALL
SELECT 'payment_cards.payment_card_id', COUNT(*) FILTER (WHERE s.payment_card_id IS NULL),
       COUNT(*) FILTER (WHERE s.payment_card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issuers t WHERE t.id = s.payment_card_id))
FROM payment_cards s
UNION ALL
SELECT 'payment_wallets.payment_card_account_id', COUNT(*) FILTER (WHERE s.payment_card_account_id IS NULL),
       COUNT(*) FILTER (WHERE s.payment_card_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_cards t WHERE t.id = s.payment_card_account_id))
FROM payment_wallets s
UNION ALL
SELECT 'payment_wallets.user_id', COUNT(*) FILTER (WHERE s.user_id IS NULL),
       COUNT(*) FILTER (WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users t WHERE t.id = s.user_id))
FROM payment_wallets s
UNION ALL
SELECT 'loyalty_cards.scheme_id', COUNT(*) FILTER (WHERE s.scheme_id IS NULL),
       COUNT(*) FILTER (WHERE s.scheme_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schemes t WHERE t.id = s.scheme_id))
FROM loyalty_cards s
UNION ALL
SELECT 'card_links.payment_card_account_id', COUNT(*) FILTER (WHERE s.payment_card_account_id IS NULL),
       COUNT(*) FILTER (WHERE s.payment_card_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_cards t WHERE t.id = s.payment_card_account_id))
FROM card_links s
UNION ALL
SELECT 'card_links.scheme_account_id', COUNT(*) FILTER (WHERE s.scheme_account_id IS NULL),
       COUNT(*) FILTER (WHERE s.scheme_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loyalty_cards t WHERE t.id = s.scheme_account_id))
FROM card_links s
UNION ALL
SELECT 'loyalty_wallets.scheme_account_id', COUNT(*) FILTER (WHERE s.scheme_account_id IS NULL),
       COUNT(*) FILTER (WHERE s.scheme_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loyalty_cards t WHERE t.id = s.scheme_account_id))
FROM loyalty_wallets s
UNION ALL
SELECT 'loyalty_wallets.user_id', COUNT(*) FILTER (WHERE s.user_id IS NULL),
       COUNT(*) FILTER (WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users t WHERE t.id = s.user_id))
FROM loyalty_wallets s
UNION ALL
SELECT 'export_transactions.user_id', COUNT(*) FILTER (WHERE s.user_id IS NULL),
       COUNT(*) FILTER (WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users t WHERE t.id = s.user_id))
FROM export_transactions s
