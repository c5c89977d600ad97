-- uses: loyalty_card_summary
SELECT * FROM loyalty_card_summary WHERE linked AND active ORDER BY merchant
