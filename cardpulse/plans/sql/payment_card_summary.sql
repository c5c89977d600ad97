-- uses: payment_card_holders
SELECT creation_date, issuer, channel, COUNT(DISTINCT fingerprint) AS card_count
FROM payment_card_holders
GROUP BY ALL
