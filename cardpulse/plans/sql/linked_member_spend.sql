-- uses: testers, customers, reported_cards, clean_transactions
WITH members AS (
    SELECT r.merchant, w.user_id, bool_or(r.linked) AS linked
    FROM reported_cards r JOIN loyalty_wallets w ON w.scheme_account_id = r.card_id
    WHERE w.user_id IN (SELECT id FROM customers)
    GROUP BY ALL
), spent AS (
    SELECT merchant, user_id, sum(spend_minor)::BIGINT AS minor FROM clean_transactions GROUP BY ALL
)
SELECT merchant, linked, count(*) AS member_count, count(minor) AS buyer_count,
       coalesce(sum(minor), 0)::BIGINT / 100 AS total_spend, median(minor) / 100 AS median_buyer_spend
FROM members LEFT JOIN spent USING (merchant, user_id)
GROUP BY ALL
