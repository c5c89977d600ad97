SELECT CAST(created_at AS DATE) AS export_day,
       COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE transaction_date < created_at - INTERVAL 7 DAY) AS late_rows,
       COUNT(*) FILTER (WHERE transaction_date IS NULL) AS undated_rows,
       COUNT(*) FILTER (WHERE transaction_date > created_at) AS ahead_rows
FROM export_transactions
GROUP BY 1
