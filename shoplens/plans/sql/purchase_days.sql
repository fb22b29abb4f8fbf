-- Distinct (customer, day) purchase days before the cutoff, with orders and revenue.
SELECT customer_id, CAST(order_ts AS DATE) AS day, count(*) AS orders,
       sum(total_amount) AS revenue
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01'
GROUP BY ALL
