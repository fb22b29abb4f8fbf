WITH b AS (
  SELECT DISTINCT customer_id AS c, subcategory AS s, order_date AS d FROM valid_lines JOIN products USING (product_id)
  WHERE customer_id IS NOT NULL AND subcategory IS NOT NULL
), q AS (
  SELECT DISTINCT c, [s] AS sequence FROM b
  UNION ALL SELECT DISTINCT x.c, [x.s, y.s] FROM b x JOIN b y ON x.c = y.c AND x.d < y.d
  UNION ALL SELECT DISTINCT x.c, [x.s, y.s, z.s] FROM b x JOIN b y ON x.c = y.c AND x.d < y.d JOIN b z ON y.c = z.c AND y.d < z.d
), n AS (SELECT sequence, count(*) AS customers FROM q GROUP BY sequence),
total AS (SELECT count(DISTINCT c) AS everyone FROM b)
SELECT n.sequence, CAST(len(n.sequence) AS INT) AS length, n.customers, n.customers / everyone AS support,
  n.customers / p.customers AS confidence,
  CASE WHEN p.customers IS NOT NULL THEN (n.customers / p.customers) / (l.customers / everyone) END AS lift
FROM n CROSS JOIN total LEFT JOIN n p ON len(n.sequence) > 1 AND p.sequence = n.sequence[:-2]
LEFT JOIN n l ON l.sequence = n.sequence[-1:]
