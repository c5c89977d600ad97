SELECT DISTINCT c.id AS card_id, l.active_link AS linked
FROM loyalty_cards c
LEFT JOIN card_links l ON l.scheme_account_id = c.id
