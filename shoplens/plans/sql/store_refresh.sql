WITH e AS (
  SELECT event_id, coalesce(event_time >= TIMESTAMP '2022-01-01' AND event_time < TIMESTAMP '2025-01-01' AND lower(trim(event_type)) IN (
    'page_view', 'product_view', 'search', 'add_to_cart', 'remove_from_cart', 'login', 'sign_up', 'begin_checkout', 'purchase'), false) AS ok
  FROM web_events
), l AS (
  SELECT order_id, line_no, order_id IN (SELECT order_id FROM shop_orders) AND quantity > 0 AND product_id IS NOT NULL AS ok FROM order_lines
), n AS (
  SELECT 'web_events' AS table_name, count(*) AS s, count(*) FILTER (WHERE NOT ok) AS r, count(DISTINCT event_id) FILTER (WHERE ok) AS loaded FROM e
  UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok)
  FROM (SELECT total_amount >= 0 AND total_amount = subtotal - discount_total + shipping_fee AS ok FROM shop_orders)
  UNION ALL SELECT 'order_lines', count(*), count(*) FILTER (WHERE NOT ok), count(DISTINCT (order_id, line_no)) FILTER (WHERE ok) FROM l
  UNION ALL SELECT 'order_updates', (SELECT count(*) FROM order_updates),
    (SELECT count(*) FROM order_updates WHERE order_id NOT IN (SELECT order_id FROM shop_orders)),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IN (SELECT order_id FROM shop_orders)))
  UNION ALL SELECT 'shopper_updates', (SELECT count(*) FROM shopper_updates),
    (SELECT count(*) FROM shopper_updates WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper_updates WHERE customer_id IN (SELECT customer_id FROM shoppers)))
)
SELECT table_name, s AS source_rows, r AS rejected, s - r - loaded AS repeats, loaded FROM n
