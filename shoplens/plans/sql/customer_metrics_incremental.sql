SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, min(order_ts) AS first_order_ts,
  max(order_ts) AS last_order_ts, count(DISTINCT CAST(order_ts AS DATE)) AS active_days
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL
