-- uses: testers, customers, reported_cards
WITH losing AS (
    SELECT r.card_id, r.merchant, max(make_date(p.expiry_year, p.expiry_month, 1)) AS lost_month
    FROM reported_cards r
    JOIN card_links l ON l.scheme_account_id = r.card_id AND l.active_link
    JOIN payment_cards p ON p.id = l.payment_card_account_id
    WHERE p.status = 1 AND make_date(p.expiry_year, p.expiry_month, 1) > DATE '$as_of'
      AND (r.card_id NOT IN (SELECT scheme_account_id FROM loyalty_wallets)
           OR r.card_id IN (SELECT scheme_account_id FROM loyalty_wallets w
                            WHERE NOT EXISTS (SELECT 1 FROM testers t WHERE t.user_id = w.user_id)))
    GROUP BY ALL
)
SELECT lost_month, merchant, count(DISTINCT losing.card_id) AS card_count, count(DISTINCT customers.id) AS holder_count
FROM losing
LEFT JOIN loyalty_wallets w ON w.scheme_account_id = losing.card_id
LEFT JOIN customers ON customers.id = w.user_id
GROUP BY ALL
