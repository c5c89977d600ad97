-- uses: customers
WITH counted AS (
    SELECT CAST(date_joined AS DATE) AS creation_date, app AS channel,
           CASE app WHEN 'Pocketline' THEN TRUE WHEN 'Harbour Bank Mobile' THEN gave_consent
                    ELSE CASE WHEN app IS NOT NULL THEN FALSE END END AS consented,
           CASE app WHEN 'Pocketline' THEN CAST(id AS VARCHAR) WHEN 'Harbour Bank Mobile' THEN external_id END AS identity
    FROM customers
    WHERE date_joined < TIMESTAMP '$as_of 00:00:00'
)
SELECT creation_date, channel, consented, COUNT(DISTINCT identity) AS user_count
FROM counted
GROUP BY ALL
