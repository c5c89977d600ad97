-- uses: daily_spend_by_merchant
SELECT * FROM daily_spend_by_merchant
