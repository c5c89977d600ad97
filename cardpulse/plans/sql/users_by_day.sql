-- uses: user_summary
SELECT channel, creation_date, CAST(SUM(user_count) AS BIGINT) AS user_count
FROM user_summary
WHERE creation_date BETWEEN DATE '$start' AND DATE '$end'
  AND channel IN ('Harbour Bank Mobile', 'Pocketline')
GROUP BY channel, creation_date
ORDER BY channel, creation_date
