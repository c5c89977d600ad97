-- uses: testers, clean_transactions
WITH witnesses AS (
    SELECT CASE provider_slug WHEN 'kumori-club' THEN 'Kumori Sushi' WHEN 'frostel-bonus-card' THEN 'Frostel Foods'
                              WHEN 'tw-threadwick' THEN 'Threadwick' WHEN 'dineplate' THEN 'Dineplate' END AS merchant,
           loyalty_id, count(DISTINCT user_id) AS people, any_value(user_id) AS person
    FROM (SELECT * FROM export_transactions UNION ALL SELECT * FROM export_archive)
    WHERE user_id IN (SELECT id FROM users)
    GROUP BY ALL
)
SELECT c.id, c.merchant, c.loyalty_id,
       CASE WHEN people = 1 THEN 'recovered' WHEN people > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome,
       CASE WHEN people = 1 THEN person END AS recovered_user_id,
       CASE WHEN people = 1 THEN person IN (SELECT user_id FROM testers) END AS is_tester
FROM clean_transactions c LEFT JOIN witnesses w ON w.merchant = c.merchant AND w.loyalty_id = c.loyalty_id
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)
