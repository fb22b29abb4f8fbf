WITH a AS (
  SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
         category, brand, CAST(sum(net) AS DECIMAL(38,6)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT order_id) AS orders
  FROM valid_lines GROUP BY ROLLUP (category, brand)
)
SELECT level, category, brand, revenue, units, orders,
       CAST(revenue AS DOUBLE) / nullif((SELECT CAST(sum(net) AS DOUBLE) FROM valid_lines), 0) AS revenue_share
FROM a
