-- uses: loyalty_card_summary
SELECT merchant,
       CAST(SUM(CASE WHEN linked THEN card_count ELSE 0 END) AS BIGINT) AS linked_count,
       CAST(SUM(card_count) AS BIGINT) AS active_count,
       CAST(SUM(CASE WHEN linked THEN card_count ELSE 0 END) AS DOUBLE) / SUM(card_count) AS share
FROM loyalty_card_summary
WHERE active
GROUP BY merchant
