WITH p AS (SELECT * FROM valid_events WHERE event_type = 'purchase'),
o AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS orders,
    count(*) FILTER (WHERE order_id IN (SELECT order_id FROM p WHERE order_id IS NOT NULL)) AS tracked
  FROM shop_orders WHERE channel IN ('web', 'app') GROUP BY ALL
), s AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS stray_events FROM p
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY ALL
)
SELECT cal.month, CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(tracked, 0) AS BIGINT) AS tracked,
  CAST(tracked AS DOUBLE) / nullif(orders, 0) AS match_rate, CAST(coalesce(stray_events, 0) AS BIGINT) AS stray_events
FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal
LEFT JOIN o USING (month) LEFT JOIN s USING (month)
