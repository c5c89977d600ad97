-- uses: user_summary
SELECT creation_date, channel,
       CAST(SUM(CASE WHEN consented THEN user_count ELSE 0 END) AS BIGINT) AS consented_count,
       CAST(SUM(user_count) AS BIGINT) AS total_count,
       CASE WHEN SUM(user_count) <> 0
            THEN CAST(SUM(CASE WHEN consented THEN user_count ELSE 0 END) AS DOUBLE) / SUM(user_count) END AS rate
FROM user_summary
WHERE channel IS NOT NULL
GROUP BY creation_date, channel
