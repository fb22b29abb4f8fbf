WITH a AS (
  SELECT promo_id, count(*) AS lines, sum(quantity) AS units, sum(gross) AS gross, sum(net) AS net,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
  FROM valid_lines WHERE promo_id IS NOT NULL GROUP BY ALL
)
SELECT p.promo_id, CAST(end_date - start_date AS INT) AS days, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(gross, 0) AS DECIMAL(38,2)) AS gross,
  CAST(coalesce(gross - net, 0) AS DECIMAL(38,6)) AS discount_cost, CAST(coalesce(net, 0) AS DECIMAL(38,6)) AS net,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers
FROM promotions p LEFT JOIN a USING (promo_id)
