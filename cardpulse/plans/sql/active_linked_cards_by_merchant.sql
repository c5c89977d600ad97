-- uses: loyalty_card_summary
SELECT merchant, CAST(SUM(card_count) AS BIGINT) AS card_count
FROM loyalty_card_summary WHERE linked AND active GROUP BY merchant ORDER BY merchant
