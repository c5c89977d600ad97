-- uses: customers
-- First the cards that count, then who holds them: customers, and nobody where
-- a card is in no wallet or in the wallet of an unknown user.
WITH counted AS (
    SELECT id, fingerprint, CAST(created AS DATE) AS creation_date,
           (SELECT min(name) FROM issuers WHERE issuers.id = payment_cards.payment_card_id) AS issuer
    FROM payment_cards
    WHERE status = 1 AND created < TIMESTAMP '$as_of 00:00:00'
      AND expiry_year * 12 + expiry_month > year(DATE '$as_of') * 12 + month(DATE '$as_of')
), held AS (
    SELECT payment_card_account_id AS card_id, user_id FROM payment_wallets WHERE user_id IN (SELECT id FROM customers)
    UNION
    SELECT payment_card_account_id, NULL FROM payment_wallets WHERE user_id NOT IN (SELECT id FROM users)
    UNION
    SELECT id, NULL FROM counted WHERE id NOT IN (SELECT payment_card_account_id FROM payment_wallets)
)
SELECT card_id, fingerprint, issuer, creation_date, user_id AS holder_user_id,
       (SELECT app FROM customers WHERE customers.id = user_id AND app IN ('Harbour Bank Mobile', 'Pocketline')) AS channel
FROM held, counted
WHERE counted.id = card_id
