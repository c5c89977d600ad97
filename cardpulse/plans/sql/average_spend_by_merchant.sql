-- uses: clean_transactions
SELECT merchant, CAST(SUM(spend_minor) AS DOUBLE) / COUNT(*) / 100 AS average_spend,
       '£' || format('{:,.2f}', CAST(SUM(spend_minor) AS DOUBLE) / COUNT(*) / 100) AS label
FROM clean_transactions GROUP BY merchant ORDER BY merchant
