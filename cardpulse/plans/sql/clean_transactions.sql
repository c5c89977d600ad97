-- uses: testers
SELECT d.id, d.transaction_id, d.transaction_date,
       CASE d.provider_slug
         WHEN 'kumori-club' THEN 'Kumori Sushi'
         WHEN 'frostel-bonus-card' THEN 'Frostel Foods'
         WHEN 'tw-threadwick' THEN 'Threadwick'
         WHEN 'dineplate' THEN 'Dineplate'
       END AS merchant,
       CAST(d.spend_amount AS DOUBLE) / 100 AS spend_amount,
       d.spend_amount AS spend_minor,
       d.loyalty_id, d.user_id
FROM (
  SELECT DISTINCT id, transaction_id, feed_type, transaction_date, created_at,
                  provider_slug, spend_amount, loyalty_id, user_id
  FROM export_transactions
  WHERE provider_slug IN ('kumori-club', 'frostel-bonus-card', 'tw-threadwick', 'dineplate')
    AND status = 'EXPORTED' AND spend_amount > 0
) d
WHERE d.feed_type IS DISTINCT FROM 'AUTH'
  AND NOT EXISTS (SELECT 1 FROM testers t WHERE t.user_id = d.user_id)
