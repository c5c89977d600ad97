SELECT provider_slug, status, COUNT(*) AS row_count, SUM(spend_amount) AS spend_minor,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM export_transactions
GROUP BY provider_slug, status
