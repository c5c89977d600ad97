-- uses: clean_transactions
SELECT merchant, CAST(SUM(spend_minor) AS DOUBLE) / 100 AS total_spend,
       '£' || format('{:,.2f}', CAST(SUM(spend_minor) AS DOUBLE) / 100) AS label
FROM clean_transactions GROUP BY merchant ORDER BY merchant
