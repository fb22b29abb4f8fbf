WITH j AS (SELECT o.order_ts, s.* FROM shop_orders o JOIN order_status s USING (order_id)),
m AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(shipped_at) AS shipped, count(delivered_at) AS delivered,
    quantile_cont((epoch_us(shipped_at) - epoch_us(order_ts)) / 3.6e9, 0.5) AS median_hours_to_ship,
    quantile_cont((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9, 0.5) AS median_hours_in_transit,
    quantile_cont((epoch_us(delivered_at) - epoch_us(order_ts)) / 3.6e9, 0.9) AS p90_hours_to_delivery
  FROM j GROUP BY ALL
)
SELECT cal.month, CAST(coalesce(shipped, 0) AS BIGINT) AS shipped, CAST(coalesce(delivered, 0) AS BIGINT) AS delivered,
  median_hours_to_ship, median_hours_in_transit, p90_hours_to_delivery
FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal LEFT JOIN m USING (month)
