-- uses: loyalty_card_holders
-- A card counts once under each state its links have, and under NULL without links.
WITH states AS (
    SELECT DISTINCT scheme_account_id AS card_id, active_link AS linked FROM card_links
    UNION ALL
    SELECT id, NULL FROM loyalty_cards WHERE id NOT IN (SELECT scheme_account_id FROM card_links)
)
SELECT creation_date, merchant, linked, active, channel, COUNT(DISTINCT card_id) AS card_count
FROM loyalty_card_holders JOIN states USING (card_id)
GROUP BY ALL
