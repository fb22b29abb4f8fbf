WITH closed AS (SELECT DISTINCT customer_id AS c FROM shopper_updates WHERE is_deleted),
pairs AS (SELECT customer_id, visitor_id FROM shop_orders UNION ALL SELECT customer_id, visitor_id FROM web_events),
cookies AS (SELECT DISTINCT visitor_id AS v FROM pairs WHERE visitor_id IS NOT NULL AND customer_id IN (SELECT c FROM closed WHERE c IS NOT NULL)),
o AS (
  SELECT order_id, coalesce(customer_id IN (SELECT c FROM closed WHERE c IS NOT NULL), false)
    OR (customer_id IS NULL AND coalesce(visitor_id IN (SELECT v FROM cookies), false)) AS personal FROM shop_orders
), e AS (
  SELECT coalesce(customer_id IN (SELECT c FROM closed WHERE c IS NOT NULL), false)
    OR (customer_id IS NULL AND coalesce(visitor_id IN (SELECT v FROM cookies), false)) AS personal FROM web_events
), n AS (
  SELECT 'shoppers' AS table_name, count(*) AS b, count(*) FILTER (WHERE customer_id IN (SELECT c FROM closed)) AS removed, 0 AS cleared FROM shoppers
  UNION ALL SELECT 'shopper_updates', count(*), count(*) FILTER (WHERE customer_id IN (SELECT c FROM closed)), 0 FROM shopper_updates
  UNION ALL SELECT 'shop_orders', count(*), 0, count(*) FILTER (WHERE personal) FROM o
  UNION ALL SELECT 'order_lines', count(*), 0, count(*) FILTER (WHERE gift_note IS NOT NULL AND order_id IN (SELECT order_id FROM o WHERE personal)) FROM order_lines
  UNION ALL SELECT 'web_events', count(*), count(*) FILTER (WHERE personal), 0 FROM e
)
SELECT table_name, b AS rows_before, removed, cleared, b - removed AS rows_after FROM n
