-- uses: user_summary
SELECT channel, CAST(SUM(user_count) AS BIGINT) AS user_count
FROM user_summary WHERE consented GROUP BY channel ORDER BY channel
