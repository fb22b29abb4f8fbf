-- Calendar-complete monthly sales series, January 2022 to December 2024.
SELECT cal.month, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers,
       identified_orders
FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal
LEFT JOIN (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(total_amount) AS revenue,
         count(*) AS orders, count(DISTINCT customer_id) AS buyers, count(customer_id) AS identified_orders
  FROM shop_orders
  WHERE order_ts >= TIMESTAMP '2022-01-01' AND order_ts < TIMESTAMP '2025-01-01'
  GROUP BY ALL
) m USING (month)
