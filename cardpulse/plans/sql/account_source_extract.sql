SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'client_apps', COUNT(*) FROM client_apps
UNION ALL SELECT 'consents', COUNT(*) FROM consents
UNION ALL SELECT 'payment_cards', COUNT(*) FROM payment_cards
UNION ALL SELECT 'issuers', COUNT(*) FROM issuers
UNION ALL SELECT 'payment_wallets', COUNT(*) FROM payment_wallets
UNION ALL SELECT 'loyalty_cards', COUNT(*) FROM loyalty_cards
UNION ALL SELECT 'schemes', COUNT(*) FROM schemes
UNION ALL SELECT 'card_links', COUNT(*) FROM card_links
UNION ALL SELECT 'loyalty_wallets', COUNT(*) FROM loyalty_wallets
