-- uses: payment_card_summary
SELECT issuer, card_count,
       CASE WHEN SUM(card_count) OVER () <> 0 THEN CAST(card_count AS DOUBLE) / SUM(card_count) OVER () END AS share
FROM (
  SELECT issuer, CAST(SUM(card_count) AS BIGINT) AS card_count
  FROM payment_card_summary
  WHERE creation_date BETWEEN DATE '$start' AND DATE '$end'
    AND channel IN ('Harbour Bank Mobile', 'Pocketline')
    AND issuer IS NOT NULL
  GROUP BY issuer
) t
ORDER BY issuer
