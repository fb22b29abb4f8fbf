WITH o AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue, min(order_ts) AS f, max(order_ts) AS l
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT o.customer_id, count(*) AS returns, sum(CASE WHEN lower(trim(r.status)) = 'refunded' THEN refund_amount END) AS refunded
      FROM return_requests r JOIN shop_orders o USING (order_id) WHERE o.customer_id IS NOT NULL GROUP BY ALL),
e AS (SELECT customer_id, count(*) AS events, max(event_time) AS last_event_time FROM valid_events WHERE customer_id IS NOT NULL GROUP BY ALL),
b AS (SELECT customer_id, brand, sum(net) AS net FROM valid_lines WHERE customer_id IS NOT NULL AND brand IS NOT NULL GROUP BY ALL),
t AS (SELECT customer_id, arg_min(brand, (-net, brand)) AS top_brand FROM b GROUP BY ALL)
SELECT s.customer_id, s.signup_at, CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
  f AS first_order_ts, l AS last_order_ts, CAST(coalesce(returns, 0) AS BIGINT) AS returns,
  CAST(coalesce(refunded, 0) AS DECIMAL(38,2)) AS refunded, CAST(coalesce(events, 0) AS BIGINT) AS events, last_event_time, top_brand
FROM shoppers s LEFT JOIN o USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id)
