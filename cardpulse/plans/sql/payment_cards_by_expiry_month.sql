SELECT make_date(c.expiry_year, c.expiry_month, 1) AS expiry_start, i.name AS issuer,
       COUNT(DISTINCT c.fingerprint) AS card_count
FROM payment_cards c
LEFT JOIN issuers i ON i.id = c.payment_card_id
WHERE c.status = 1 AND c.expiry_year IS NOT NULL AND c.expiry_month IS NOT NULL
GROUP BY 1, 2
