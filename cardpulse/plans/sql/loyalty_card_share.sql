-- uses: loyalty_card_summary
SELECT merchant, card_count,
       CASE WHEN SUM(card_count) OVER () <> 0 THEN CAST(card_count AS DOUBLE) / SUM(card_count) OVER () END AS share
FROM (
  SELECT merchant, CAST(SUM(card_count) AS BIGINT) AS card_count
  FROM loyalty_card_summary
  WHERE linked AND active
    AND creation_date BETWEEN DATE '$start' AND DATE '$end'
    AND channel IN ('Harbour Bank Mobile', 'Pocketline')
  GROUP BY merchant
) t
ORDER BY merchant
