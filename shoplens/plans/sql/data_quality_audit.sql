WITH we AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE event_time IS NULL) AS null_time,
    count(*) FILTER (WHERE event_time < TIMESTAMP '2022-01-01' OR event_time >= TIMESTAMP '2025-01-01') AS out_of_span,
    count(*) FILTER (WHERE coalesce(lower(trim(event_type)) NOT IN ('page_view', 'product_view', 'search', 'add_to_cart',
        'remove_from_cart', 'login', 'sign_up', 'begin_checkout', 'purchase'), true)) AS bad_type,
    count(*) - count(DISTINCT event_id) AS extra_copy,
    count(*) FILTER (WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS bad_payload,
    count(*) FILTER (WHERE received_at > event_time + INTERVAL 24 HOUR) AS late
  FROM web_events
), so AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE coalesce(total_amount <> subtotal - discount_total + shipping_fee, true)) AS total_mismatch,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS unknown_customer
  FROM shop_orders
), ol AS (
  SELECT count(*) AS r, count(*) - count(DISTINCT (order_id, line_no)) AS extra_copy,
    count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS orphan,
    count(*) FILTER (WHERE quantity <= 0) AS bad_quantity, count(*) FILTER (WHERE product_id IS NULL) AS null_product,
    count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) AS unknown_product
  FROM order_lines
), ou AS (SELECT count(*) AS r, count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS unknown_order FROM order_updates),
rr AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) AS unknown_order,
    (SELECT count(*) FROM return_requests x JOIN (SELECT DISTINCT ON (order_id, line_no) order_id, line_no, quantity AS q FROM order_lines) l
       USING (order_id, line_no) WHERE x.quantity > l.q) AS too_many
  FROM return_requests
)
SELECT 'web_events' AS table_name, 'null_time' AS check_name, null_time AS violations, r AS table_rows FROM we
UNION ALL SELECT 'web_events', 'out_of_span', out_of_span, r FROM we
UNION ALL SELECT 'web_events', 'bad_type', bad_type, r FROM we
UNION ALL SELECT 'web_events', 'extra_copy', extra_copy, r FROM we
UNION ALL SELECT 'web_events', 'bad_payload', bad_payload, r FROM we
UNION ALL SELECT 'web_events', 'late', late, r FROM we
UNION ALL SELECT 'shop_orders', 'negative_total', negative_total, r FROM so
UNION ALL SELECT 'shop_orders', 'total_mismatch', total_mismatch, r FROM so
UNION ALL SELECT 'shop_orders', 'unknown_customer', unknown_customer, r FROM so
UNION ALL SELECT 'order_lines', 'extra_copy', extra_copy, r FROM ol
UNION ALL SELECT 'order_lines', 'orphan', orphan, r FROM ol
UNION ALL SELECT 'order_lines', 'bad_quantity', bad_quantity, r FROM ol
UNION ALL SELECT 'order_lines', 'null_product', null_product, r FROM ol
UNION ALL SELECT 'order_lines', 'unknown_product', unknown_product, r FROM ol
UNION ALL SELECT 'order_updates', 'unknown_order', unknown_order, r FROM ou
UNION ALL SELECT 'return_requests', 'unknown_order', unknown_order, r FROM rr
UNION ALL SELECT 'return_requests', 'too_many', too_many, r FROM rr
