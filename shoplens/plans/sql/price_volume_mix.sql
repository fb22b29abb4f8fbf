WITH p AS (
  SELECT category,
    CAST(sum(CASE WHEN order_date < DATE '2024-01-01' THEN quantity END) AS DOUBLE) AS q0,
    CAST(sum(CASE WHEN order_date >= DATE '2024-01-01' THEN quantity END) AS DOUBLE) AS q1,
    sum(CASE WHEN order_date < DATE '2024-01-01' THEN net END) AS n0,
    sum(CASE WHEN order_date >= DATE '2024-01-01' THEN net END) AS n1
  FROM valid_lines WHERE order_date >= DATE '2023-01-01' AND order_date < DATE '2025-01-01'
  GROUP BY category
), b AS (SELECT *, CAST(n0 AS DOUBLE) / q0 AS p0, CAST(n1 AS DOUBLE) / q1 AS p1 FROM p WHERE n0 IS NOT NULL AND n1 IS NOT NULL),
s AS (
  SELECT sum(q0) AS Q0, sum(q1) AS Q1, CAST(sum(n0) AS DOUBLE) / sum(q0) AS P0,
         sum(q1 * p0) AS sq1p0, sum(q1 * (p1 - p0)) AS price FROM b
)
SELECT coalesce((Q1 - Q0) * P0, 0) AS volume, coalesce(sq1p0 - Q1 * P0, 0) AS mix, coalesce(price, 0) AS price,
  coalesce((SELECT CAST(sum(n1) AS DOUBLE) FROM p WHERE n0 IS NULL), 0) AS new_items,
  coalesce(-(SELECT CAST(sum(n0) AS DOUBLE) FROM p WHERE n1 IS NULL), 0) AS lost_items,
  CAST(coalesce((SELECT sum(n1) FROM p), 0) - coalesce((SELECT sum(n0) FROM p), 0) AS DOUBLE) AS total_change
FROM s
