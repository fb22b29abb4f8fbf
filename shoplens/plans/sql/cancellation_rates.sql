WITH c AS (SELECT DISTINCT order_id FROM order_updates WHERE lower(trim(status)) = 'cancelled')
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, payment_method, count(*) AS orders,
  count(c.order_id) AS cancelled, CAST(count(c.order_id) AS DOUBLE) / count(*) AS cancel_rate
FROM shop_orders o LEFT JOIN c USING (order_id) GROUP BY ALL
