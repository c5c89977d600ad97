SELECT CAST(MIN(created_at) AS DATE) AS cutover_day
FROM export_transactions
WHERE provider_slug IN ('kumori-club', 'frostel-bonus-card', 'tw-threadwick', 'dineplate')
  AND status = 'EXPORTED' AND spend_amount > 0
