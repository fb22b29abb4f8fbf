WITH v AS (
  SELECT event_id, visitor_id, customer_id, event_time, lower(trim(event_type)) AS event_type, product_id, order_id,
         page_url, utm_source, device, search_query, payload, received_at
  FROM web_events
  WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2022-01-01' AND event_time < TIMESTAMP '2025-01-01'
    AND lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
        'remove_from_cart', 'login', 'sign_up', 'begin_checkout', 'purchase')
), o AS (
  SELECT *, lag(received_at) OVER (PARTITION BY event_id ORDER BY received_at, visitor_id NULLS FIRST,
      customer_id NULLS FIRST, event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
      order_id NULLS FIRST, page_url NULLS FIRST, utm_source NULLS FIRST, device NULLS FIRST,
      search_query NULLS FIRST, payload NULLS FIRST) AS prev
  FROM v
)
SELECT event_id, visitor_id, customer_id, event_time, event_type, product_id, order_id, page_url, utm_source,
  device, search_query,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
       THEN try_cast(json(payload) AS MAP(VARCHAR, VARCHAR)) END AS attrs,
  received_at, CAST(event_time AS DATE) AS event_date
FROM o WHERE prev IS NULL OR received_at > prev + INTERVAL 24 HOUR
