SELECT date_trunc('hour', order_ts) AS hour_start, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT customer_id) AS buyers
FROM shop_orders GROUP BY ALL
