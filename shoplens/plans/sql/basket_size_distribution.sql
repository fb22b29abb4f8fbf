WITH o AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units FROM valid_lines GROUP BY ALL),
d AS (SELECT units, count(*) AS orders FROM o GROUP BY ALL)
SELECT units, orders, orders / sum(orders) OVER () AS share,
  sum(orders) OVER (ORDER BY units) / sum(orders) OVER () AS cumulative_share
FROM d
