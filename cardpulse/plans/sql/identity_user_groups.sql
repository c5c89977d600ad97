-- uses: clean_transactions
WITH RECURSIVE
ids AS (SELECT DISTINCT external_id AS k, id AS u FROM users WHERE external_id IS NOT NULL),
accounts AS (
  SELECT DISTINCT t.merchant AS m, t.loyalty_id AS k, t.user_id AS u
  FROM clean_transactions t JOIN users x ON x.id = t.user_id
  WHERE t.loyalty_id IS NOT NULL
),
ties AS (
  SELECT p.u AS a, q.u AS b FROM ids p JOIN ids q ON p.k = q.k AND p.u <> q.u
  UNION
  SELECT p.u, q.u FROM accounts p JOIN accounts q ON p.m = q.m AND p.k = q.k AND p.u <> q.u
),
reach(node, label) AS (
  SELECT DISTINCT a, a FROM ties
  UNION
  SELECT t.b, r.label FROM reach r JOIN ties t ON t.a = r.node
),
labels AS (SELECT node, MIN(label) AS group_id FROM reach GROUP BY node)
SELECT node AS user_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size
FROM labels
