-- uses: testers
-- Rows that belong to testers, or to cards that testers hold and nobody else does.
WITH payment_gone AS (
    SELECT payment_card_account_id AS id FROM payment_wallets WHERE user_id IS NOT NULL GROUP BY 1
    HAVING bool_and(user_id IN (SELECT user_id FROM testers))
), loyalty_gone AS (
    SELECT scheme_account_id AS id FROM loyalty_wallets WHERE user_id IS NOT NULL GROUP BY 1
    HAVING bool_and(user_id IN (SELECT user_id FROM testers))
), judged AS (
    SELECT 'users' AS table_name, id IN (SELECT user_id FROM testers) AS gone FROM users
    UNION ALL SELECT 'consents', user_id IN (SELECT user_id FROM testers) FROM consents
    UNION ALL SELECT 'payment_wallets', user_id IN (SELECT user_id FROM testers) FROM payment_wallets
    UNION ALL SELECT 'loyalty_wallets', user_id IN (SELECT user_id FROM testers) FROM loyalty_wallets
    UNION ALL SELECT 'export_transactions', user_id IN (SELECT user_id FROM testers) FROM export_transactions
    UNION ALL SELECT 'export_archive', user_id IN (SELECT user_id FROM testers) FROM export_archive
    UNION ALL SELECT 'payment_cards', id IN (SELECT id FROM payment_gone) FROM payment_cards
    UNION ALL SELECT 'loyalty_cards', id IN (SELECT id FROM loyalty_gone) FROM loyalty_cards
    UNION ALL SELECT 'card_links', coalesce(payment_card_account_id IN (SELECT id FROM payment_gone), false)
                                OR coalesce(scheme_account_id IN (SELECT id FROM loyalty_gone), false) FROM card_links
)
SELECT table_name, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (gone IS NOT TRUE) AS kept_rows
FROM judged GROUP BY table_name
