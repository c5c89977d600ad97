-- uses: payment_card_summary
SELECT creation_date, issuer, CAST(SUM(card_count) AS BIGINT) AS card_count
FROM payment_card_summary
WHERE creation_date BETWEEN DATE '$start' AND DATE '$end'
  AND channel IN ('Harbour Bank Mobile', 'Pocketline')
  AND issuer IS NOT NULL
GROUP BY creation_date, issuer
