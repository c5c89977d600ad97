-- uses: user_summary, loyalty_card_summary
SELECT 'consented_users' AS headline, channel AS name, CAST(SUM(user_count) AS BIGINT) AS value
FROM user_summary WHERE consented GROUP BY channel
UNION ALL
SELECT 'active_linked_cards', merchant, CAST(SUM(card_count) AS BIGINT)
FROM loyalty_card_summary WHERE linked AND active GROUP BY merchant
