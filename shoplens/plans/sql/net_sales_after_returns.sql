WITH n AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net) AS net FROM valid_lines GROUP BY ALL),
r AS (
  SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month, sum(rr.refund_amount) AS refunds
  FROM return_requests rr JOIN shop_orders o USING (order_id)
  WHERE lower(trim(rr.status)) = 'refunded' AND rr.refund_amount IS NOT NULL GROUP BY ALL
)
SELECT cal.month, CAST(coalesce(net, 0) AS DECIMAL(38,6)) AS net_sales,
  CAST(coalesce(refunds, 0) AS DECIMAL(38,2)) AS refunds,
  CAST(coalesce(net, 0) - coalesce(refunds, 0) AS DECIMAL(38,6)) AS net_after_returns
FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal
LEFT JOIN n USING (month) LEFT JOIN r USING (month)
