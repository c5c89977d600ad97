WITH linked AS (
  SELECT DISTINCT l.payment_card_account_id AS card_id
  FROM card_links l
  JOIN loyalty_cards c ON c.id = l.scheme_account_id
  JOIN schemes s ON s.id = c.scheme_id
  WHERE l.active_link AND s.company IN ('Kumori Sushi', 'Frostel Foods', 'Threadwick', 'Dineplate')
)
SELECT i.name AS issuer, COUNT(*) AS card_count,
       COUNT(k.card_id) AS linked_count,
       CAST(COUNT(k.card_id) AS DOUBLE) / COUNT(*) AS share
FROM payment_cards p
LEFT JOIN issuers i ON i.id = p.payment_card_id
LEFT JOIN linked k ON k.card_id = p.id
WHERE p.status = 1 AND make_date(p.expiry_year, p.expiry_month, 1) > DATE '$as_of'
  AND CAST(p.created AS DATE) < DATE '$as_of'
GROUP BY i.name
ORDER BY issuer
