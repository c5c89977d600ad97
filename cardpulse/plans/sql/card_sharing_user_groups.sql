WITH RECURSIVE
pay AS (
  SELECT DISTINCT c.fingerprint AS k, w.user_id AS u
  FROM payment_wallets w
  JOIN payment_cards c ON c.id = w.payment_card_account_id
  JOIN users x ON x.id = w.user_id
),
loy AS (
  SELECT DISTINCT w.scheme_account_id AS k, w.user_id AS u
  FROM loyalty_wallets w
  JOIN loyalty_cards c ON c.id = w.scheme_account_id
  JOIN users x ON x.id = w.user_id
),
ties AS (
  SELECT p.u AS a, q.u AS b FROM pay p JOIN pay q ON p.k = q.k AND p.u <> q.u
  UNION
  SELECT p.u, q.u FROM loy p JOIN loy q ON p.k = q.k AND p.u <> q.u
),
reach(node, label) AS (
  SELECT DISTINCT a, a FROM ties
  UNION
  SELECT t.b, r.label FROM reach r JOIN ties t ON t.a = r.node
),
labels AS (SELECT node, MIN(label) AS group_id FROM reach GROUP BY node)
SELECT node AS user_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size
FROM labels
