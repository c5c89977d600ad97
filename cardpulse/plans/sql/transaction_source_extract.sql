SELECT id, transaction_id, feed_type, transaction_date, created_at, provider_slug, spend_amount,
       loyalty_id, user_id, status
FROM export_transactions
