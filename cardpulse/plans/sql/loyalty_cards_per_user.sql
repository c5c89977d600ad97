WITH held AS (
  SELECT w.user_id, COUNT(DISTINCT w.scheme_account_id) AS card_count
  FROM loyalty_wallets w
  JOIN loyalty_cards c ON c.id = w.scheme_account_id
  JOIN schemes s ON s.id = c.scheme_id
  JOIN users u ON u.id = w.user_id
  WHERE s.company IN ('Kumori Sushi', 'Frostel Foods', 'Threadwick', 'Dineplate')
    AND NOT COALESCE(u.email LIKE '%@pocketline%' OR u.email LIKE '%@testpocketline%'
                     OR u.email LIKE '%@e2e.pocketline.example%', FALSE)
  GROUP BY w.user_id
)
SELECT card_count, COUNT(*) AS user_count FROM held GROUP BY card_count ORDER BY card_count
