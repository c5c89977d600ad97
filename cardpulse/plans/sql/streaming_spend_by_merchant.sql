-- uses: transaction_stats_refresh
SELECT * FROM transaction_stats_refresh
