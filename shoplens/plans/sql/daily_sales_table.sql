SELECT order_date, brand, category, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(gross) AS DECIMAL(38,2)) AS gross, CAST(sum(gross) - sum(net) AS DECIMAL(38,6)) AS discount_cost,
  CAST(sum(net) AS DECIMAL(38,6)) AS net, count(DISTINCT customer_id) AS buyers
FROM valid_lines GROUP BY ALL
