WITH counts AS (
    SELECT CASE provider_slug WHEN 'kumori-club' THEN 'Kumori Sushi' WHEN 'frostel-bonus-card' THEN 'Frostel Foods'
                              WHEN 'tw-threadwick' THEN 'Threadwick' WHEN 'dineplate' THEN 'Dineplate' END AS merchant,
           created_at::DATE AS export_day, count(DISTINCT id) AS row_count
    FROM export_transactions
    WHERE provider_slug IN ('kumori-club', 'frostel-bonus-card', 'tw-threadwick', 'dineplate')
    GROUP BY ALL
), days AS (
    SELECT merchant, unnest(generate_series(min(export_day), DATE '$as_of' - 1, INTERVAL 1 DAY))::DATE AS export_day
    FROM counts GROUP BY merchant
), calendar AS (
    SELECT merchant, export_day, coalesce(row_count, 0) AS row_count FROM days LEFT JOIN counts USING (merchant, export_day)
), compared AS (
    SELECT d.export_day, d.merchant, d.row_count,
           CASE WHEN count(b.row_count) >= 4 THEN median(b.row_count) END AS expected
    FROM calendar d LEFT JOIN calendar b
      ON b.merchant = d.merchant AND d.export_day - b.export_day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT export_day, merchant, row_count, expected,
       CASE WHEN expected IS NULL THEN NULL WHEN row_count < expected / 2 THEN 'low'
            WHEN row_count > 2 * expected THEN 'high' ELSE 'none' END AS alert
FROM compared
