SELECT id, created_at, transaction_date, provider_slug,
       CASE WHEN transaction_date IS NULL THEN 'undated'
            WHEN transaction_date < TIMESTAMP '2000-01-01 00:00:00' THEN 'before_2000'
            WHEN transaction_date > created_at THEN 'after_export' END AS reason
FROM export_transactions
WHERE transaction_date IS NULL OR transaction_date < TIMESTAMP '2000-01-01 00:00:00' OR transaction_date > created_at
