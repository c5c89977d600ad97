SELECT id, transaction_id, feed_type, transaction_date, created_at, provider_slug, spend_amount,
       loyalty_id, user_id, status, COUNT(*) AS copies
FROM export_transactions
GROUP BY ALL
HAVING COUNT(*) > 1
