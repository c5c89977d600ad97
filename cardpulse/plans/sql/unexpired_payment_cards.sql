SELECT id AS card_id, fingerprint, payment_card_id, make_date(expiry_year, expiry_month, 1) AS expiry_start
FROM payment_cards
WHERE status = 1 AND make_date(expiry_year, expiry_month, 1) > DATE '$as_of'
