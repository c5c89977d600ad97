-- uses: customers, reported_cards
WITH people AS (
    SELECT date_trunc('month', date_joined)::DATE AS signup_month, app AS channel,
           app = 'Pocketline' OR gave_consent AS s1,
           id IN (SELECT w.user_id FROM payment_wallets w JOIN payment_cards c ON c.id = w.payment_card_account_id
                  WHERE c.status = 1 AND w.user_id IS NOT NULL) AS s2,
           id IN (SELECT w.user_id FROM loyalty_wallets w JOIN reported_cards c ON c.card_id = w.scheme_account_id
                  WHERE c.linked AND w.user_id IS NOT NULL) AS s3,
           id IN (SELECT user_id FROM (SELECT * FROM export_transactions UNION ALL SELECT * FROM export_archive)
                  WHERE provider_slug IN ('kumori-club', 'frostel-bonus-card', 'tw-threadwick', 'dineplate')
                    AND status = 'EXPORTED' AND spend_amount > 0 AND feed_type IS DISTINCT FROM 'AUTH'
                    AND user_id IS NOT NULL) AS s4
    FROM customers
    WHERE app IN ('Harbour Bank Mobile', 'Pocketline') AND date_joined < TIMESTAMP '$as_of 00:00:00'
)
SELECT signup_month, channel, count(*) AS joined, count(*) FILTER (s1) AS consented,
       count(*) FILTER (s1 AND s2) AS with_payment_card, count(*) FILTER (s1 AND s2 AND s3) AS with_linked_card,
       count(*) FILTER (s1 AND s2 AND s3 AND s4) AS purchased
FROM people
GROUP BY ALL
