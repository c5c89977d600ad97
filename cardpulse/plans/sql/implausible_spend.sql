-- uses: testers, clean_transactions
WITH usual AS (
    SELECT merchant, median(spend_minor) AS middle, sum(spend_minor)::BIGINT AS total FROM clean_transactions GROUP BY ALL
)
SELECT id, merchant, user_id, spend_amount, middle / 100 AS median_spend, spend_amount / (total / 100) AS share_of_total
FROM clean_transactions JOIN usual USING (merchant)
WHERE spend_minor > 1000 * middle
