-- uses: testers
WITH tagged AS (
  SELECT *,
         CASE WHEN provider_slug IS NULL
                   OR provider_slug NOT IN ('kumori-club', 'frostel-bonus-card', 'tw-threadwick', 'dineplate') THEN 'merchant'
              WHEN status IS NULL OR status <> 'EXPORTED' THEN 'status'
              WHEN spend_amount IS NULL OR spend_amount <= 0 THEN 'spend' END AS early
  FROM export_transactions
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id, transaction_id, feed_type, transaction_date, created_at,
                                            provider_slug, spend_amount, loyalty_id, user_id) AS copy_no
  FROM tagged WHERE early IS NULL
),
reasons AS (
  SELECT early AS reason FROM tagged WHERE early IS NOT NULL
  UNION ALL
  SELECT CASE WHEN copy_no > 1 THEN 'duplicate'
              WHEN feed_type = 'AUTH' THEN 'auth_feed'
              WHEN EXISTS (SELECT 1 FROM testers t WHERE t.user_id = r.user_id) THEN 'tester'
              ELSE 'kept' END
  FROM ranked r
)
SELECT reason, COUNT(*) AS row_count FROM reasons GROUP BY reason ORDER BY reason
