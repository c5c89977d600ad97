-- uses: loyalty_card_summary
SELECT creation_date, merchant, CAST(SUM(card_count) AS BIGINT) AS card_count
FROM loyalty_card_summary
WHERE creation_date BETWEEN DATE '$start' AND DATE '$end'
  AND channel IN ('Harbour Bank Mobile', 'Pocketline')
GROUP BY creation_date, merchant
ORDER BY merchant
