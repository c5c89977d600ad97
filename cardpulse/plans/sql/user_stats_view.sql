-- uses: user_summary, payment_card_summary, loyalty_card_summary
SELECT 'loyalty_cards_by_day' AS report, creation_date AS day, merchant AS name,
       CAST(SUM(card_count) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS share
FROM loyalty_card_summary
WHERE creation_date BETWEEN DATE '$start' AND DATE '$end' AND channel IN ('Harbour Bank Mobile', 'Pocketline')
GROUP BY creation_date, merchant
UNION ALL
SELECT 'loyalty_card_share', CAST(NULL AS DATE), merchant, card_count,
       CAST(card_count AS DOUBLE) / SUM(card_count) OVER ()
FROM (
  SELECT merchant, CAST(SUM(card_count) AS BIGINT) AS card_count FROM loyalty_card_summary
  WHERE linked AND active AND creation_date BETWEEN DATE '$start' AND DATE '$end'
    AND channel IN ('Harbour Bank Mobile', 'Pocketline')
  GROUP BY merchant
) l
UNION ALL
SELECT 'users_by_day', creation_date, channel, CAST(SUM(user_count) AS BIGINT), CAST(NULL AS DOUBLE)
FROM user_summary
WHERE creation_date BETWEEN DATE '$start' AND DATE '$end' AND channel IN ('Harbour Bank Mobile', 'Pocketline')
GROUP BY creation_date, channel
UNION ALL
SELECT 'payment_card_share', CAST(NULL AS DATE), issuer, card_count,
       CAST(card_count AS DOUBLE) / SUM(card_count) OVER ()
FROM (
  SELECT issuer, CAST(SUM(card_count) AS BIGINT) AS card_count FROM payment_card_summary
  WHERE creation_date BETWEEN DATE '$start' AND DATE '$end' AND issuer IS NOT NULL
    AND channel IN ('Harbour Bank Mobile', 'Pocketline')
  GROUP BY issuer
) p
