-- Active loyalty cards of the reported merchants and whether one of their links is active.
SELECT c.id AS card_id, s.company AS merchant,
       EXISTS (SELECT 1 FROM card_links l WHERE l.scheme_account_id = c.id AND l.active_link) AS linked
FROM loyalty_cards c JOIN schemes s ON s.id = c.scheme_id
WHERE c.status = 1 AND s.company IN ('Kumori Sushi', 'Frostel Foods', 'Threadwick', 'Dineplate')
